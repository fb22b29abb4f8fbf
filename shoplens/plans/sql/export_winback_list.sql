WITH g AS (
  SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM purchase_days
), p AS (
  SELECT customer_id, count(*) AS purchase_days, quantile_cont(CAST(gap AS DOUBLE), 0.5) AS median_gap_days,
         CAST(DATE '2025-01-01' - max(day) AS INT) AS recency_days, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM g GROUP BY ALL
), c AS (SELECT * FROM p WHERE purchase_days >= 3 AND recency_days > 2.0 * median_gap_days)
SELECT c.customer_id, lower(trim(v.email)) AS email_key, v.loyalty_tier, c.recency_days, c.median_gap_days, c.revenue
FROM c JOIN profile_versions v ON v.customer_id = c.customer_id AND v.is_current
WHERE v.marketing_opt_in AND v.email IS NOT NULL
