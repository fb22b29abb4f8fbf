WITH e AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_extract_string(payload, '$.ua') END AS ua
  FROM valid_events
), u AS (SELECT visitor_id, ua, count(*) AS n FROM e WHERE ua IS NOT NULL GROUP BY ALL),
top AS (SELECT visitor_id, arg_min(ua, (-n, ua)) AS user_agent FROM u GROUP BY ALL),
v AS (
  SELECT visitor_id, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen,
         bool_or(coalesce(lower(ua) LIKE '%bot%', false)) AS is_bot
  FROM e GROUP BY ALL
)
SELECT v.visitor_id, v.events, v.events / (SELECT count(*) FROM valid_events) AS share, first_seen, last_seen, user_agent
FROM v LEFT JOIN top USING (visitor_id) WHERE is_bot
