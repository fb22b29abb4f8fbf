WITH p1 AS (
  SELECT customer_id, CAST(DATE '2024-07-01' - max(CAST(order_ts AS DATE)) AS INT) AS r, count(*) AS f,
         CAST(sum(total_amount) AS DOUBLE) AS m
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_ts < TIMESTAMP '2024-07-01' GROUP BY ALL
), c1 AS (SELECT quantile_cont(CAST(r AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS rc, quantile_cont(CAST(f AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS fc FROM p1),
s1 AS (SELECT customer_id, 5 - len(list_filter(rc, lambda x: x < r)) AS rs, 1 + len(list_filter(fc, lambda x: x < f)) AS fs FROM p1, c1),
p2 AS (
  SELECT customer_id, CAST(DATE '2025-01-01' - max(CAST(order_ts AS DATE)) AS INT) AS r, count(*) AS f
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_ts < TIMESTAMP '2025-01-01' GROUP BY ALL
), c2 AS (SELECT quantile_cont(CAST(r AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS rc, quantile_cont(CAST(f AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS fc FROM p2),
s2 AS (SELECT customer_id, 5 - len(list_filter(rc, lambda x: x < r)) AS rs, 1 + len(list_filter(fc, lambda x: x < f)) AS fs FROM p2, c2),
seg1 AS (SELECT customer_id, CASE WHEN rs > 3 AND fs > 3 THEN 'loyal' WHEN rs > 3 THEN 'promising' WHEN fs > 3 THEN 'at_risk' ELSE 'dormant' END AS seg FROM s1),
seg2 AS (SELECT customer_id, CASE WHEN rs > 3 AND fs > 3 THEN 'loyal' WHEN rs > 3 THEN 'promising' WHEN fs > 3 THEN 'at_risk' ELSE 'dormant' END AS seg FROM s2),
mv AS (SELECT coalesce(seg1.seg, '(new)') AS from_segment, seg2.seg AS to_segment FROM seg2 LEFT JOIN seg1 USING (customer_id)),
a AS (SELECT from_segment, to_segment, count(*) AS customers FROM mv GROUP BY ALL)
SELECT from_segment, to_segment, customers, customers / sum(customers) OVER (PARTITION BY from_segment) AS share FROM a
