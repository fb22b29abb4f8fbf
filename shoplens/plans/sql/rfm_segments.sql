WITH p AS (
  SELECT customer_id, CAST(DATE '2025-01-01' - max(CAST(order_ts AS DATE)) AS INT) AS recency_days,
         count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(38,2)) AS monetary
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_ts < TIMESTAMP '2025-01-01'
  GROUP BY ALL
), c AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS rc,
         quantile_cont(CAST(frequency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS fc,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS mc
  FROM p
), s AS (
  SELECT p.*,
    CAST(5 - len(list_filter(rc, lambda x: x < recency_days)) AS INT) AS r_score,
    CAST(1 + len(list_filter(fc, lambda x: x < frequency)) AS INT) AS f_score,
    CAST(1 + len(list_filter(mc, lambda x: x < CAST(monetary AS DOUBLE))) AS INT) AS m_score
  FROM p, c
)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
  CASE WHEN r_score > 3 AND f_score > 3 THEN 'loyal' WHEN r_score > 3 THEN 'promising'
       WHEN f_score > 3 THEN 'at_risk' ELSE 'dormant' END AS segment
FROM s
