WITH m AS (
  SELECT cal.month, CAST(coalesce(b, 0) AS BIGINT) AS buyers, coalesce(o, 0) AS o, coalesce(r, 0) AS r
  FROM (SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS month) cal
  LEFT JOIN (
    SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, count(DISTINCT customer_id) AS b,
           count(*) AS o, sum(total_amount) AS r
    FROM shop_orders WHERE customer_id IS NOT NULL
      AND order_ts >= TIMESTAMP '2022-01-01' AND order_ts < TIMESTAMP '2025-01-01'
    GROUP BY ALL) x USING (month)
), s AS (
  SELECT month, buyers, CAST(buyers AS DOUBLE) AS b1, CAST(o AS DOUBLE) / nullif(buyers, 0) AS f1,
         CAST(r AS DOUBLE) / nullif(o, 0) AS a1, CAST(r AS DOUBLE) AS r1
  FROM m
), l AS (
  SELECT *, lag(b1) OVER w AS b0, lag(f1) OVER w AS f0, lag(a1) OVER w AS a0, lag(r1) OVER w AS r0,
         row_number() OVER w AS n
  FROM s WINDOW w AS (ORDER BY month)
)
SELECT month, buyers, f1 AS orders_per_buyer, a1 AS aov,
  CASE WHEN b0 > 0 AND b1 > 0 THEN (b1 - b0) * f0 * a0 END AS buyer_effect,
  CASE WHEN b0 > 0 AND b1 > 0 THEN b1 * (f1 - f0) * a0 END AS frequency_effect,
  CASE WHEN b0 > 0 AND b1 > 0 THEN b1 * f1 * (a1 - a0) END AS aov_effect,
  r1 - r0 AS revenue_change
FROM l WHERE n > 1
