WITH d AS (
  SELECT customer_id, day, row_number() OVER (PARTITION BY customer_id ORDER BY day) AS rn FROM purchase_days
), f AS (
  SELECT customer_id, min(day) AS first_day, max(CASE WHEN rn = 2 THEN day END) AS second_day
  FROM d WHERE rn <= 2 GROUP BY ALL
), e AS (
  SELECT first_day + INTERVAL 90 DAY < DATE '2025-01-01' AS eligible,
         coalesce(second_day <= first_day + INTERVAL 90 DAY, false) AS back
  FROM f
)
SELECT count(*) FILTER (WHERE eligible) AS eligible,
       count(*) FILTER (WHERE eligible AND back) AS repeaters,
       CAST(count(*) FILTER (WHERE eligible AND back) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE eligible), 0) AS repeat_rate
FROM e
