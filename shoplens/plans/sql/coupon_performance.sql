WITH o AS (SELECT *, nullif(upper(trim(coupon_code)), '') AS code FROM shop_orders),
pc AS (SELECT DISTINCT nullif(upper(trim(coupon_code)), '') AS code FROM promotions)
SELECT code AS coupon_code, count(*) AS orders, count(DISTINCT customer_id) AS buyers,
  CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue, CAST(sum(discount_total) AS DECIMAL(38,2)) AS discount,
  min(order_ts) AS first_used, max(order_ts) AS last_used, code IN (SELECT code FROM pc WHERE code IS NOT NULL) AS campaign_code
FROM o WHERE code IS NOT NULL GROUP BY code
