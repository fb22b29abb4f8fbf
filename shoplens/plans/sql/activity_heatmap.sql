WITH g AS (SELECT CAST(w AS INT) AS weekday, CAST(h AS INT) AS hour FROM range(7) t(w), range(24) u(h)),
a AS (SELECT CAST(isodow(event_time) - 1 AS INT) AS weekday, CAST(hour(event_time) AS INT) AS hour,
             count(*) AS events, count(DISTINCT visitor_id) AS visitors FROM valid_events GROUP BY ALL)
SELECT g.weekday, g.hour, CAST(coalesce(events, 0) AS BIGINT) AS events, CAST(coalesce(visitors, 0) AS BIGINT) AS visitors
FROM g LEFT JOIN a USING (weekday, hour)
