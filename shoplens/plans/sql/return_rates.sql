WITH s AS (SELECT category, sum(quantity) AS units_sold FROM valid_lines GROUP BY ALL),
c AS (SELECT r.*, lower(trim(r.status)) AS st, p.category FROM return_requests r LEFT JOIN products p USING (product_id)
      WHERE lower(trim(r.status)) IN ('approved', 'refunded')),
rt AS (SELECT category, sum(quantity) AS units_returned, sum(CASE WHEN st = 'refunded' THEN refund_amount END) AS refund_total FROM c GROUP BY ALL),
rs AS (SELECT category, lower(trim(reason)) AS reason, count(*) AS n FROM c WHERE reason IS NOT NULL GROUP BY ALL),
tr AS (SELECT category, arg_min(reason, (-n, reason)) AS top_reason FROM rs GROUP BY ALL),
k AS (SELECT category FROM s UNION SELECT category FROM rt)
SELECT k.category, CAST(coalesce(units_sold, 0) AS BIGINT) AS units_sold, CAST(coalesce(units_returned, 0) AS BIGINT) AS units_returned,
  CAST(coalesce(units_returned, 0) AS DOUBLE) / nullif(units_sold, 0) AS return_rate,
  CAST(coalesce(refund_total, 0) AS DECIMAL(38,2)) AS refund_total, top_reason
FROM k LEFT JOIN s ON s.category IS NOT DISTINCT FROM k.category
LEFT JOIN rt ON rt.category IS NOT DISTINCT FROM k.category LEFT JOIN tr ON tr.category IS NOT DISTINCT FROM k.category
