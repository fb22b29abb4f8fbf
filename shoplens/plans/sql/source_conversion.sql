WITH s AS (
  SELECT visitor_id, session_no, count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    coalesce((array_agg(utm_source ORDER BY seq))[1], '(direct)') AS source
  FROM sessions GROUP BY visitor_id, session_no
)
SELECT source, count(*) AS sessions, count(DISTINCT visitor_id) AS visitors, count(*) FILTER (WHERE purchases > 0) AS converted,
  CAST(count(*) FILTER (WHERE purchases > 0) AS DOUBLE) / count(*) AS conversion_rate,
  CAST(count(*) FILTER (WHERE events = 1) AS DOUBLE) / count(*) AS bounce_rate,
  CAST(sum(purchases) AS BIGINT) AS purchases
FROM s GROUP BY source
