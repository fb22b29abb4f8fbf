-- Current order status folded from the status feed (latest update, later stage on ties).
SELECT o.order_id, coalesce(u.status, lower(trim(o.status))) AS status, coalesce(u.changed_at, o.order_ts) AS status_at,
  u.paid_at, u.shipped_at, u.delivered_at, u.returned_at, u.cancelled_at
FROM shop_orders o LEFT JOIN (
  SELECT order_id,
    arg_max(st, (changed_at, rk)) AS status, max(changed_at) AS changed_at,
    min(changed_at) FILTER (WHERE st = 'paid') AS paid_at, min(changed_at) FILTER (WHERE st = 'shipped') AS shipped_at,
    min(changed_at) FILTER (WHERE st = 'delivered') AS delivered_at, min(changed_at) FILTER (WHERE st = 'returned') AS returned_at,
    min(changed_at) FILTER (WHERE st = 'cancelled') AS cancelled_at
  FROM (SELECT *, lower(trim(status)) AS st,
          coalesce(list_position(['placed', 'paid', 'shipped', 'delivered', 'returned', 'cancelled'], lower(trim(status))) - 1, -1) AS rk
        FROM order_updates)
  GROUP BY order_id
) u USING (order_id)
