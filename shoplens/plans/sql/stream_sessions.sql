WITH c AS (SELECT * FROM valid_events WHERE received_at <= event_time + INTERVAL 48 HOUR),
n AS (
  SELECT *, CAST(sum(CASE WHEN prev_t IS NULL OR event_time > prev_t + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY visitor_id ORDER BY event_time, event_id) AS INT) AS session_no
  FROM (SELECT *, lag(event_time) OVER (PARTITION BY visitor_id ORDER BY event_time, event_id) AS prev_t FROM c)
), s AS (SELECT *, row_number() OVER (PARTITION BY visitor_id, session_no ORDER BY event_time, event_id) AS seq FROM n)
SELECT visitor_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
  epoch_us(max(event_time)) / 1e6 - epoch_us(min(event_time)) / 1e6 AS duration_seconds,
  count(*) AS events, arg_min(event_type, seq) AS entry_type, arg_max(event_type, seq) AS exit_type,
  count(*) = 1 AS bounce, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  count(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted,
  (array_agg(utm_source ORDER BY seq))[1] AS entry_utm_source, (array_agg(device ORDER BY seq))[1] AS device
FROM s GROUP BY visitor_id, session_no
