SELECT month, revenue,
  CAST(revenue AS DOUBLE) / nullif(CAST(lag(revenue, 1) OVER w AS DOUBLE), 0) - 1 AS mom_growth,
  CAST(revenue AS DOUBLE) / nullif(CAST(lag(revenue, 12) OVER w AS DOUBLE), 0) - 1 AS yoy_growth,
  CASE WHEN row_number() OVER w >= 3
       THEN avg(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS trailing_mean_3
FROM monthly_kpis
WINDOW w AS (ORDER BY month)
