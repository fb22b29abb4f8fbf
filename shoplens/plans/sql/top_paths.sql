WITH p AS (
  SELECT string_agg(event_type, ' > ' ORDER BY seq) AS path FROM sessions WHERE seq <= 3 GROUP BY visitor_id, session_no
), c AS (SELECT path, count(*) AS sessions FROM p GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY sessions DESC, path COLLATE "C") AS rank, sessions / sum(sessions) OVER () AS share FROM c)
SELECT CAST(rank AS INT) AS rank, path, sessions, share FROM r WHERE rank <= 20
