WITH b AS (
  SELECT * FROM shop_orders WHERE order_ts < TIMESTAMP '2025-01-01'
), f AS (
  SELECT customer_id, min(CAST(order_ts AS DATE)) AS first_day FROM b WHERE customer_id IS NOT NULL GROUP BY ALL
), m AS (
  SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month,
    count(DISTINCT CASE WHEN CAST(order_ts AS DATE) = first_day THEN b.customer_id END) AS new_customers,
    sum(CASE WHEN CAST(order_ts AS DATE) = first_day THEN total_amount END) AS new_revenue,
    count(DISTINCT CASE WHEN CAST(order_ts AS DATE) <> first_day THEN b.customer_id END) AS returning_customers,
    sum(CASE WHEN CAST(order_ts AS DATE) <> first_day THEN total_amount END) AS returning_revenue,
    sum(CASE WHEN b.customer_id IS NULL THEN total_amount END) AS guest_revenue
  FROM b LEFT JOIN f USING (customer_id) GROUP BY ALL
), cal AS (
  SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS month
)
SELECT cal.month, CAST(coalesce(new_customers, 0) AS BIGINT) AS new_customers,
  CAST(coalesce(new_revenue, 0) AS DECIMAL(38,2)) AS new_revenue,
  CAST(coalesce(returning_customers, 0) AS BIGINT) AS returning_customers,
  CAST(coalesce(returning_revenue, 0) AS DECIMAL(38,2)) AS returning_revenue,
  CAST(coalesce(guest_revenue, 0) AS DECIMAL(38,2)) AS guest_revenue
FROM cal LEFT JOIN m USING (month)
