WITH t AS (
  SELECT o.*, CASE WHEN o.customer_id IS NULL THEN '(guest)' ELSE coalesce(v.loyalty_tier, '(unknown)') END AS tier
  FROM shop_orders o LEFT JOIN profile_versions v ON v.customer_id = o.customer_id AND v.valid_from <= o.order_ts
    AND (v.valid_to IS NULL OR o.order_ts < v.valid_to)
)
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, tier AS loyalty_tier, count(*) AS orders,
  count(DISTINCT customer_id) AS buyers, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM t GROUP BY ALL
