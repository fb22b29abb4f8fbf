WITH RECURSIVE p AS (
  SELECT visitor_id, customer_id FROM valid_events UNION ALL SELECT visitor_id, customer_id FROM shop_orders
), e AS (SELECT DISTINCT visitor_id, customer_id FROM p WHERE visitor_id IS NOT NULL AND customer_id IS NOT NULL),
arcs AS (SELECT (1, visitor_id) AS a, (0, customer_id) AS b FROM e UNION ALL SELECT (0, customer_id), (1, visitor_id) FROM e),
nodes AS (
  SELECT DISTINCT (1, visitor_id) AS n FROM p WHERE visitor_id IS NOT NULL
  UNION SELECT DISTINCT (0, customer_id) FROM p WHERE customer_id IS NOT NULL
), reach(n, r) AS (SELECT n, n FROM nodes UNION SELECT arcs.b, reach.r FROM reach JOIN arcs ON arcs.a = reach.n),
lbl AS (SELECT n, min(r) AS person FROM reach GROUP BY n),
o AS (
  SELECT person, arg_min(order_ts, (order_ts, order_id)) AS order_ts
  FROM shop_orders JOIN lbl ON n = CASE WHEN visitor_id IS NOT NULL THEN (1, visitor_id) ELSE (0, customer_id) END
  WHERE visitor_id IS NOT NULL OR customer_id IS NOT NULL GROUP BY person
), visits AS (
  SELECT visitor_id, session_no, min(event_time) AS session_start, (array_agg(utm_source ORDER BY seq))[1] AS utm
  FROM sessions GROUP BY ALL
), j AS (
  SELECT person, count(*) AS visits, min(session_start) AS opened, arg_min(coalesce(utm, '(direct)'), (session_start, visitor_id)) AS source
  FROM visits JOIN lbl ON n = (1, visitor_id) JOIN o USING (person) WHERE session_start <= order_ts GROUP BY person
)
SELECT coalesce(source, '(no visit)') AS source, count(*) AS buyers, median(visits) AS median_visits,
  median((epoch_us(order_ts) - epoch_us(opened)) / 86400e6) AS median_days, avg(CASE WHEN visits = 1 THEN 1.0 WHEN visits > 1 THEN 0.0 END) AS single_visit_share
FROM o LEFT JOIN j USING (person) GROUP BY ALL
