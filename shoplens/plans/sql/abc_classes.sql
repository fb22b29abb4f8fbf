WITH p AS (SELECT product_id, CAST(sum(net) AS DECIMAL(38,6)) AS revenue FROM valid_lines GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank,
    coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
    sum(revenue) OVER () AS total
  FROM p
)
SELECT product_id, revenue, rank, CAST(before AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS share_before,
  CASE WHEN before < total * 0.8 THEN 'A' WHEN before < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
