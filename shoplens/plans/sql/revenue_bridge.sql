WITH b AS (SELECT * FROM shop_orders WHERE order_ts < TIMESTAMP '2025-01-01'),
cm AS (
  SELECT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month, sum(total_amount) AS r1
  FROM b WHERE customer_id IS NOT NULL GROUP BY ALL
), l AS (
  SELECT *, year(month) * 12 + month(month) AS idx,
    lag(year(month) * 12 + month(month)) OVER w AS prev_idx, lag(r1) OVER w AS prev_r,
    lead(year(month) * 12 + month(month)) OVER w AS next_idx
  FROM cm WINDOW w AS (PARTITION BY customer_id ORDER BY month)
), mv AS (
  SELECT month,
    sum(CASE WHEN prev_idx IS NULL THEN r1 END) AS new_revenue,
    sum(CASE WHEN prev_idx < idx - 1 THEN r1 END) AS resurrected,
    sum(CASE WHEN prev_idx = idx - 1 AND r1 > prev_r THEN r1 - prev_r END) AS expansion,
    sum(CASE WHEN prev_idx = idx - 1 AND r1 < prev_r THEN r1 - prev_r END) AS contraction
  FROM l GROUP BY ALL
), ch AS (
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, -sum(r1) AS churned
  FROM l WHERE next_idx IS NULL OR next_idx > idx + 1 GROUP BY ALL
), tot AS (
  SELECT cal.month, coalesce(a, 0) AS a, coalesce(g, 0) AS g
  FROM (SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS month) cal
  LEFT JOIN (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, sum(total_amount) AS a,
                    sum(CASE WHEN customer_id IS NULL THEN total_amount END) AS g
             FROM b GROUP BY ALL) x USING (month)
), s AS (
  SELECT month, a - lag(a) OVER (ORDER BY month) AS total_change, g - lag(g) OVER (ORDER BY month) AS guest_change
  FROM tot
)
SELECT s.month,
  CAST(coalesce(new_revenue, 0) AS DECIMAL(38,2)) AS new_revenue,
  CAST(coalesce(resurrected, 0) AS DECIMAL(38,2)) AS resurrected,
  CAST(coalesce(expansion, 0) AS DECIMAL(38,2)) AS expansion,
  CAST(coalesce(contraction, 0) AS DECIMAL(38,2)) AS contraction,
  CAST(coalesce(churned, 0) AS DECIMAL(38,2)) AS churned,
  CAST(guest_change AS DECIMAL(38,2)) AS guest_change,
  CAST(total_change AS DECIMAL(38,2)) AS total_change
FROM s LEFT JOIN mv USING (month) LEFT JOIN ch USING (month)
WHERE s.month >= DATE '2022-02-01'
