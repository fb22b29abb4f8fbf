WITH t AS (
  SELECT month, row_number() OVER (ORDER BY month) AS n,
         sum(revenue) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS t_rev,
         sum(revenue) OVER (ORDER BY month ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) AS p_rev
  FROM monthly_kpis
), f AS (
  SELECT *, year(month) * 12 + month(month) - row_number() OVER (ORDER BY month) AS grp
  FROM t WHERE n >= 24 AND p_rev > 0 AND t_rev * 100 <= p_rev * 101
)
SELECT min(month) AS start_month, max(month) AS end_month, CAST(count(*) AS INT) AS months,
       arg_max(CAST(t_rev AS DOUBLE) / CAST(p_rev AS DOUBLE) - 1, month) AS growth_at_end
FROM f GROUP BY grp HAVING count(*) >= 3
