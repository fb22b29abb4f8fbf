WITH f AS (
  SELECT order_id, arg_min(event_id, (event_time, event_id)) AS p_id, arg_min(event_time, (event_time, event_id)) AS p_time,
         arg_min(visitor_id, (event_time, event_id)) AS visitor_id
  FROM valid_events WHERE event_type = 'purchase' AND order_id IS NOT NULL GROUP BY ALL
), t AS (
  SELECT f.order_id, o.total_amount, e.utm_source
  FROM f JOIN shop_orders o ON o.order_id = f.order_id AND o.channel IN ('web', 'app')
  LEFT JOIN valid_events e ON e.visitor_id = f.visitor_id AND e.utm_source IS NOT NULL
    AND (e.event_time, e.event_id) < (f.p_time, f.p_id) AND e.event_time >= f.p_time - INTERVAL 7 DAY
), n AS (SELECT order_id, total_amount, coalesce(utm_source, '(none)') AS channel, count(utm_source) OVER (PARTITION BY order_id) AS k FROM t)
SELECT channel, count(DISTINCT order_id) AS orders,
  sum(CASE WHEN k = 0 THEN CAST(total_amount AS DOUBLE) ELSE CAST(total_amount AS DOUBLE) / k END) AS credited_revenue
FROM n GROUP BY channel
