WITH s AS (
  SELECT visitor_id, session_no, count(*) AS events, bool_or(event_type = 'purchase') AS converted,
    epoch_us(max(event_time)) / 1e6 - epoch_us(min(event_time)) / 1e6 AS duration_seconds,
    (array_agg(device ORDER BY seq))[1] AS device
  FROM sessions GROUP BY visitor_id, session_no
)
SELECT device, count(*) AS sessions, count(*) FILTER (WHERE converted) AS converted,
  CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) AS conversion_rate,
  CAST(count(*) FILTER (WHERE events = 1) AS DOUBLE) / count(*) AS bounce_rate,
  quantile_cont(duration_seconds, 0.5) AS median_duration_seconds
FROM s GROUP BY device
