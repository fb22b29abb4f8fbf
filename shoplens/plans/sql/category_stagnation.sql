WITH cats AS (SELECT DISTINCT category FROM valid_lines),
cal AS (SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS month),
m AS (SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net) AS revenue FROM valid_lines
      WHERE order_date >= DATE '2022-01-01' AND order_date < DATE '2025-01-01' GROUP BY ALL),
s AS (SELECT c.category, cal.month, coalesce(m.revenue, 0) AS revenue FROM cats c CROSS JOIN cal
      LEFT JOIN m ON m.category IS NOT DISTINCT FROM c.category AND m.month = cal.month),
t AS (
  SELECT category, month, row_number() OVER w AS n,
    sum(revenue) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS t_rev,
    sum(revenue) OVER (w ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) AS p_rev
  FROM s WINDOW w AS (PARTITION BY category ORDER BY month)
), f AS (
  SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY category ORDER BY month) AS grp
  FROM t WHERE n >= 24 AND p_rev > 0 AND t_rev * 100 <= p_rev * 101
)
SELECT category, min(month) AS start_month, max(month) AS end_month, CAST(count(*) AS INT) AS months,
  arg_max(CAST(t_rev AS DOUBLE) / CAST(p_rev AS DOUBLE) - 1, month) AS growth_at_end
FROM f GROUP BY category, grp HAVING count(*) >= 3
