SELECT o.order_id, coalesce(u.status, lower(trim(o.status))) AS status, coalesce(u.changed_at, o.order_ts) AS status_at
FROM shop_orders o LEFT JOIN (
  SELECT order_id, arg_max(st, (changed_at, rk)) AS status, max(changed_at) AS changed_at
  FROM (SELECT *, lower(trim(status)) AS st,
          coalesce(list_position(['placed', 'paid', 'shipped', 'delivered', 'returned', 'cancelled'], lower(trim(status))) - 1, -1) AS rk
        FROM order_updates WHERE changed_at < TIMESTAMP '2024-07-01')
  GROUP BY order_id
) u USING (order_id)
WHERE o.order_ts < TIMESTAMP '2024-07-01'
