WITH s AS (
  SELECT month, CAST(revenue AS DOUBLE) AS rev, row_number() OVER (ORDER BY month) AS n, count(*) OVER () AS total,
    avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY month ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING) AS m1,
    avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING) AS m2
  FROM monthly_kpis
), r AS (
  SELECT month(month) AS moy, rev / nullif((m1 + m2) / 2, 0) AS ratio FROM s WHERE n > 6 AND n <= total - 6
), g AS (SELECT moy, count(*) AS ratios, avg(ratio) AS raw FROM r WHERE ratio IS NOT NULL GROUP BY ALL)
SELECT CAST(moy AS INT) AS month_of_year, CAST(ratios AS BIGINT) AS ratios, raw / (SELECT avg(raw) FROM g) AS seasonal_index
FROM g
