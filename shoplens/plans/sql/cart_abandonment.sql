WITH s AS (
  SELECT min(seq) FILTER (WHERE event_type = 'add_to_cart') AS first_cart,
         max(seq) FILTER (WHERE event_type = 'purchase') AS last_goal, arg_min(device, seq) AS device0,
         (array_agg(device ORDER BY seq))[1] AS device
  FROM sessions GROUP BY visitor_id, session_no
)
SELECT device, count(*) AS cart_sessions, count(*) FILTER (WHERE last_goal IS NULL OR last_goal < first_cart) AS abandoned,
  CAST(count(*) FILTER (WHERE last_goal IS NULL OR last_goal < first_cart) AS DOUBLE) / count(*) AS abandonment_rate
FROM s WHERE first_cart IS NOT NULL GROUP BY device
