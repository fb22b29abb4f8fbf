WITH f AS (
  SELECT order_id, arg_min(event_id, (event_time, event_id)) AS event_id, arg_min(event_time, (event_time, event_id)) AS event_time,
         arg_min(visitor_id, (event_time, event_id)) AS visitor_id
  FROM valid_events WHERE event_type = 'purchase' AND order_id IS NOT NULL GROUP BY ALL
), a AS (
  SELECT f.order_id,
    (SELECT max((t.event_time, t.event_id, t.utm_source)) FROM valid_events t
     WHERE t.visitor_id = f.visitor_id AND t.utm_source IS NOT NULL
       AND (t.event_time, t.event_id) < (f.event_time, f.event_id)) AS tch, f.event_time
  FROM f
), c AS (SELECT order_id, coalesce(CASE WHEN tch[1] >= event_time - INTERVAL 24 HOUR THEN tch[3] END, '(none)') AS channel FROM a)
SELECT coalesce(c.channel, '(untracked)') AS channel, count(*) AS orders, CAST(sum(o.total_amount) AS DECIMAL(38,2)) AS revenue
FROM shop_orders o LEFT JOIN c USING (order_id) WHERE o.channel IN ('web', 'app') GROUP BY ALL
