WITH d AS (
  SELECT customer_id, day, row_number() OVER (PARTITION BY customer_id ORDER BY day) AS rn FROM purchase_days
), f AS (
  SELECT customer_id, min(day) AS first_day, max(CASE WHEN rn = 2 THEN day END) AS second_day
  FROM d WHERE rn <= 2 GROUP BY ALL
), t AS (
  SELECT CAST(coalesce(second_day - first_day, DATE '2025-01-01' - first_day) AS INT) AS t_days,
         second_day IS NOT NULL AS event
  FROM f
), g AS (
  SELECT t_days, count(*) FILTER (WHERE event) AS repurchased, count(*) FILTER (WHERE NOT event) AS censored
  FROM t GROUP BY ALL
), r AS (
  SELECT *, sum(repurchased + censored) OVER (ORDER BY t_days DESC) AS at_risk FROM g
)
SELECT t_days, CAST(at_risk AS BIGINT) AS at_risk, repurchased, censored,
       exp(sum(ln(greatest(1 - repurchased / at_risk, 1e-300))) OVER (ORDER BY t_days)) AS survival
FROM r
