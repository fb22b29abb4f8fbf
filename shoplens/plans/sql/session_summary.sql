SELECT visitor_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
  epoch_us(max(event_time)) / 1e6 - epoch_us(min(event_time)) / 1e6 AS duration_seconds,
  count(*) AS events, arg_min(event_type, seq) AS entry_type, arg_max(event_type, seq) AS exit_type,
  count(*) = 1 AS bounce, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  count(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted,
  (array_agg(utm_source ORDER BY seq))[1] AS entry_utm_source,
  (array_agg(device ORDER BY seq))[1] AS device
FROM sessions GROUP BY visitor_id, session_no
