WITH d AS (
  SELECT DISTINCT l.customer_id, p.subcategory, l.order_date AS day
  FROM valid_lines l JOIN products p USING (product_id)
  WHERE l.customer_id IS NOT NULL AND l.order_date < DATE '2025-01-01' AND p.subcategory IS NOT NULL
    AND p.category IN ('skincare', 'makeup', 'fragrance', 'haircare')
), g AS (
  SELECT *, day - lag(day) OVER (PARTITION BY customer_id, subcategory ORDER BY day) AS gap FROM d
), b AS (
  SELECT customer_id, subcategory, count(*) AS purchase_days, max(day) AS last_purchase,
         quantile_cont(CAST(gap AS DOUBLE), 0.5) AS gap
  FROM g GROUP BY ALL
), t AS (
  SELECT subcategory, quantile_cont(gap, 0.5) AS typical_gap_days FROM b WHERE gap IS NOT NULL GROUP BY ALL
), r AS (
  SELECT customer_id, subcategory, purchase_days, last_purchase, typical_gap_days,
         last_purchase + CAST(ceil(typical_gap_days) AS INT) AS due_date
  FROM b JOIN t USING (subcategory)
)
SELECT * FROM r WHERE due_date >= DATE '2025-01-01' AND due_date < DATE '2025-02-01'
