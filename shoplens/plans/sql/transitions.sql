WITH p AS (SELECT event_type AS from_type, coalesce(next_type, '(exit)') AS to_type, count(*) AS transitions FROM sessions GROUP BY ALL)
SELECT from_type, to_type, transitions, transitions / sum(transitions) OVER (PARTITION BY from_type) AS probability FROM p
