WITH cm AS (
  SELECT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month, sum(total_amount) AS revenue
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_ts < TIMESTAMP '2025-01-01'
  GROUP BY ALL
), c AS (
  SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm
), a AS (
  SELECT cohort_month,
         CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INT) AS age,
         sum(revenue) AS revenue
  FROM c GROUP BY ALL
), s AS (
  SELECT cohort_month, count(*) AS cohort_size FROM c WHERE month = cohort_month GROUP BY ALL
), g AS (
  SELECT cohort_month, cohort_size, CAST(unnest(range(0, (2024 * 12 + 12) - (year(cohort_month) * 12 + month(cohort_month)) + 1)) AS INT) AS age
  FROM s WHERE cohort_month <= DATE '2024-12-01'
), j AS (
  SELECT g.*, CAST(sum(coalesce(a.revenue, 0)) OVER (PARTITION BY g.cohort_month ORDER BY g.age) AS DECIMAL(38,2)) AS cumulative_revenue
  FROM g LEFT JOIN a USING (cohort_month, age)
)
SELECT cohort_month, age, cohort_size, cumulative_revenue,
       CAST(cumulative_revenue AS DOUBLE) / cohort_size AS value_per_customer
FROM j
