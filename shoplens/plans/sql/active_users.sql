WITH vd AS (SELECT DISTINCT visitor_id, event_date FROM valid_events),
cal AS (SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS d),
c AS (
  SELECT cal.d AS event_date,
    (SELECT count(DISTINCT visitor_id) FROM vd WHERE vd.event_date = cal.d) AS dau,
    (SELECT count(DISTINCT visitor_id) FROM vd WHERE vd.event_date BETWEEN cal.d - 6 AND cal.d) AS wau,
    (SELECT count(DISTINCT visitor_id) FROM vd WHERE vd.event_date BETWEEN cal.d - 29 AND cal.d) AS mau
  FROM cal
)
SELECT event_date, CAST(dau AS BIGINT) AS dau, CAST(wau AS BIGINT) AS wau, CAST(mau AS BIGINT) AS mau,
       CAST(dau AS DOUBLE) / nullif(mau, 0) AS stickiness
FROM c
