WITH RECURSIVE p AS (
  SELECT visitor_id, customer_id FROM valid_events UNION ALL SELECT visitor_id, customer_id FROM shop_orders
), e AS (SELECT DISTINCT visitor_id, customer_id FROM p WHERE visitor_id IS NOT NULL AND customer_id IS NOT NULL),
arcs AS (
  SELECT (1, visitor_id) AS a, (0, customer_id) AS b FROM e UNION ALL SELECT (0, customer_id), (1, visitor_id) FROM e
), nodes AS (
  SELECT DISTINCT (1, visitor_id) AS n FROM p WHERE visitor_id IS NOT NULL
  UNION SELECT DISTINCT (0, customer_id) FROM e
), reach(n, r) AS (
  SELECT n, n FROM nodes
  UNION SELECT arcs.b, reach.r FROM reach JOIN arcs ON arcs.a = reach.n
), lbl AS (SELECT n, min(r) AS label FROM reach GROUP BY n),
sizes AS (SELECT label, count(*) FILTER (WHERE n[1] = 1) AS visitors, count(*) FILTER (WHERE n[1] = 0) AS customers FROM lbl GROUP BY label)
SELECT n[2] AS visitor_id, CASE WHEN label[1] = 0 THEN label[2] END AS person_id, visitors, customers
FROM lbl JOIN sizes USING (label) WHERE n[1] = 1
