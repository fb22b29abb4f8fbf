-- Valid events with session number, position in session and next type in session.
SELECT *, row_number() OVER (PARTITION BY visitor_id, session_no ORDER BY event_time, event_id) AS seq,
       CASE WHEN lead(session_no) OVER (PARTITION BY visitor_id ORDER BY event_time, event_id) = session_no
            THEN lead(event_type) OVER (PARTITION BY visitor_id ORDER BY event_time, event_id) END AS next_type
FROM (
  SELECT *, CAST(sum(CASE WHEN prev_t IS NULL OR event_time > prev_t + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY visitor_id ORDER BY event_time, event_id) AS INT) AS session_no
  FROM (SELECT *, lag(event_time) OVER (PARTITION BY visitor_id ORDER BY event_time, event_id) AS prev_t
        FROM valid_events)
)
