WITH cm AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_ts < TIMESTAMP '2025-01-01'
), l AS (
  SELECT *, year(month) * 12 + month(month) AS idx,
         lag(year(month) * 12 + month(month)) OVER (PARTITION BY customer_id ORDER BY month) AS prev_idx,
         lead(year(month) * 12 + month(month)) OVER (PARTITION BY customer_id ORDER BY month) AS next_idx
  FROM cm
), m AS (
  SELECT month, count(*) FILTER (WHERE prev_idx IS NULL) AS new_customers,
         count(*) FILTER (WHERE prev_idx = idx - 1) AS retained,
         count(*) FILTER (WHERE prev_idx < idx - 1) AS resurrected
  FROM l GROUP BY ALL
), ch AS (
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS churned
  FROM l WHERE next_idx IS NULL OR next_idx > idx + 1 GROUP BY ALL
), cal AS (
  SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS month
)
SELECT cal.month, CAST(coalesce(new_customers, 0) AS BIGINT) AS new_customers,
       CAST(coalesce(retained, 0) AS BIGINT) AS retained,
       CAST(coalesce(resurrected, 0) AS BIGINT) AS resurrected,
       CAST(coalesce(churned, 0) AS BIGINT) AS churned
FROM cal LEFT JOIN m USING (month) LEFT JOIN ch USING (month)
