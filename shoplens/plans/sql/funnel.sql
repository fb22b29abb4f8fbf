WITH e1 AS (
  SELECT visitor_id, arg_min(event_time, (event_time, event_id)) AS t1, arg_min(event_id, (event_time, event_id)) AS i1
  FROM valid_events WHERE event_type = 'product_view' GROUP BY ALL
), e2 AS (
  SELECT e1.*, (SELECT min((v.event_time, v.event_id)) FROM valid_events v WHERE v.visitor_id = e1.visitor_id
      AND v.event_type = 'add_to_cart' AND (v.event_time, v.event_id) > (e1.t1, e1.i1)
      AND v.event_time <= e1.t1 + INTERVAL 24 HOUR) AS r2
  FROM e1
), e3 AS (
  SELECT e2.*, (SELECT min((v.event_time, v.event_id)) FROM valid_events v WHERE e2.r2 IS NOT NULL AND v.visitor_id = e2.visitor_id
      AND v.event_type = 'begin_checkout' AND (v.event_time, v.event_id) > e2.r2
      AND v.event_time <= e2.t1 + INTERVAL 24 HOUR) AS r3
  FROM e2
), e4 AS (
  SELECT e3.*, (SELECT min((v.event_time, v.event_id)) FROM valid_events v WHERE e3.r3 IS NOT NULL AND v.visitor_id = e3.visitor_id
      AND v.event_type = 'purchase' AND (v.event_time, v.event_id) > e3.r3
      AND v.event_time <= e3.t1 + INTERVAL 24 HOUR) AS r4
  FROM e3
), s AS (
  SELECT 1 AS step, 'product_view' AS event_type, count(*) AS visitors, CASE WHEN count(*) > 0 THEN 0.0 END AS median_seconds FROM e4
  UNION ALL SELECT 2, 'add_to_cart', count(r2), quantile_cont(epoch_us(r2[1]) / 1e6 - epoch_us(t1) / 1e6, 0.5) FROM e4
  UNION ALL SELECT 3, 'begin_checkout', count(r3), quantile_cont(epoch_us(r3[1]) / 1e6 - epoch_us(t1) / 1e6, 0.5) FROM e4
  UNION ALL SELECT 4, 'purchase', count(r4), quantile_cont(epoch_us(r4[1]) / 1e6 - epoch_us(t1) / 1e6, 0.5) FROM e4
)
SELECT CAST(step AS INT) AS step, event_type, CAST(visitors AS BIGINT) AS visitors,
  CASE WHEN step > 1 THEN CAST(visitors AS DOUBLE) / nullif(lag(visitors) OVER (ORDER BY step), 0) END AS step_conversion,
  CAST(visitors AS DOUBLE) / nullif(first(visitors) OVER (ORDER BY step), 0) AS overall_conversion,
  CAST(median_seconds AS DOUBLE) AS median_seconds
FROM s
