WITH o AS (
  SELECT o.*, lower(trim(s.acquisition_channel)) AS acquisition_channel
  FROM shop_orders o LEFT JOIN shoppers s USING (customer_id)
  WHERE o.customer_id IS NOT NULL AND o.order_ts < TIMESTAMP '2025-01-01'
), cm AS (
  SELECT DISTINCT customer_id, acquisition_channel, CAST(date_trunc('month', order_ts) AS DATE) AS month FROM o
), c AS (
  SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm
), a AS (
  SELECT acquisition_channel, cohort_month,
         CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INT) AS age,
         count(*) AS active
  FROM c GROUP BY ALL
), s AS (
  SELECT acquisition_channel, cohort_month, count(*) AS cohort_size FROM c WHERE month = cohort_month GROUP BY ALL
), g AS (
  SELECT acquisition_channel, cohort_month, cohort_size,
         CAST(unnest(range(0, (2024 * 12 + 12) - (year(cohort_month) * 12 + month(cohort_month)) + 1)) AS INT) AS age
  FROM s WHERE cohort_month <= DATE '2024-12-01'
)
SELECT g.acquisition_channel, g.cohort_month, g.age, g.cohort_size,
       CAST(coalesce(a.active, 0) AS BIGINT) AS active, coalesce(a.active, 0) / g.cohort_size AS retention
FROM g LEFT JOIN a ON a.acquisition_channel IS NOT DISTINCT FROM g.acquisition_channel
  AND a.cohort_month = g.cohort_month AND a.age = g.age
