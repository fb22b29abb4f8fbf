WITH w AS (
  SELECT brand, CAST(date_trunc('week', order_date) AS DATE) AS week, count(*) AS lines,
         sum(gross * discount_rate) AS disc, sum(gross) AS gross
  FROM valid_lines WHERE brand IS NOT NULL AND CAST(date_trunc('week', order_date) AS DATE) + 7 <= DATE '2025-01-01'
  GROUP BY ALL
), q AS (
  SELECT *, (week - DATE '2000-01-03') // 7 - row_number() OVER (PARTITION BY brand ORDER BY week) AS grp
  FROM w WHERE lines >= 2 AND disc >= 0.15 * gross
)
SELECT brand, min(week) AS start_date, CAST(max(week) + 7 AS DATE) AS end_date, CAST(count(*) AS INT) AS weeks,
  CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(disc) AS DOUBLE) / nullif(CAST(sum(gross) AS DOUBLE), 0) AS discount_share
FROM q GROUP BY brand, grp
