WITH cm AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_ts < TIMESTAMP '2025-01-01'
), c AS (
  SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm
), a AS (
  SELECT cohort_month,
         CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INT) AS age,
         count(*) AS active
  FROM c GROUP BY ALL
), s AS (
  SELECT cohort_month, count(*) AS cohort_size FROM c WHERE month = cohort_month GROUP BY ALL
), g AS (
  SELECT cohort_month, cohort_size, CAST(unnest(range(0, (2024 * 12 + 12) - (year(cohort_month) * 12 + month(cohort_month)) + 1)) AS INT) AS age
  FROM s WHERE cohort_month <= DATE '2024-12-01'
)
SELECT g.cohort_month, g.age, g.cohort_size, CAST(coalesce(a.active, 0) AS BIGINT) AS active,
       coalesce(a.active, 0) / g.cohort_size AS retention
FROM g LEFT JOIN a USING (cohort_month, age)
