WITH g AS (
  SELECT CAST(day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS DOUBLE) AS gap FROM purchase_days
)
SELECT count(gap) AS gaps, avg(gap) AS mean_days,
       quantile_cont(gap, 0.25) AS p25_days, quantile_cont(gap, 0.5) AS median_days,
       quantile_cont(gap, 0.75) AS p75_days
FROM g WHERE gap IS NOT NULL
