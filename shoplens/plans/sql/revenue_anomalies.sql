WITH d AS (
  SELECT cal.order_date, CAST(coalesce(r, 0) AS DECIMAL(38,2)) AS revenue
  FROM (SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS order_date) cal
  LEFT JOIN (SELECT CAST(order_ts AS DATE) AS order_date, sum(total_amount) AS r FROM shop_orders
             WHERE order_ts >= TIMESTAMP '2022-01-01' AND order_ts < TIMESTAMP '2025-01-01' GROUP BY ALL) x USING (order_date)
), s AS (
  SELECT order_date, revenue, row_number() OVER w AS n,
    avg(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS trailing_mean,
    stddev_samp(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS trailing_std
  FROM d WINDOW w AS (ORDER BY order_date)
), z AS (
  SELECT order_date, revenue, trailing_mean, trailing_std,
    CASE WHEN trailing_std <> 0 THEN (CAST(revenue AS DOUBLE) - trailing_mean) / trailing_std END AS z
  FROM s WHERE n > 28
)
SELECT * FROM z WHERE abs(z) > 3
