WITH t AS (
  SELECT month, row_number() OVER (ORDER BY month) AS n,
         sum(revenue) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS t_rev,
         sum(revenue) OVER (ORDER BY month ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) AS p_rev
  FROM monthly_kpis
), f AS (
  SELECT *, year(month) * 12 + month(month) - row_number() OVER (ORDER BY month) AS grp
  FROM t WHERE n >= 24 AND p_rev > 0 AND t_rev * 100 <= p_rev * 101
), runs AS (
  SELECT min(month) AS start_month, max(month) AS end_month FROM f GROUP BY grp HAVING count(*) >= 3
), w AS (
  SELECT start_month, end_month, CASE WHEN o.order_ts >= CAST(end_month - INTERVAL 11 MONTH AS TIMESTAMP) THEN 1 ELSE 0 END AS win,
         o.customer_id, o.total_amount
  FROM runs JOIN shop_orders o ON o.customer_id IS NOT NULL
    AND o.order_ts >= CAST(end_month - INTERVAL 23 MONTH AS TIMESTAMP) AND o.order_ts < CAST(end_month + INTERVAL 1 MONTH AS TIMESTAMP)
), a AS (
  SELECT start_month, end_month,
    CAST(count(DISTINCT customer_id) FILTER (WHERE win = 0) AS DOUBLE) AS b0, CAST(count(*) FILTER (WHERE win = 0) AS DOUBLE) AS o0,
    CAST(sum(total_amount) FILTER (WHERE win = 0) AS DOUBLE) AS r0,
    CAST(count(DISTINCT customer_id) FILTER (WHERE win = 1) AS DOUBLE) AS b1, CAST(count(*) FILTER (WHERE win = 1) AS DOUBLE) AS o1,
    CAST(sum(total_amount) FILTER (WHERE win = 1) AS DOUBLE) AS r1
  FROM w GROUP BY ALL
), e AS (
  SELECT *, o0 / nullif(b0, 0) AS f0, r0 / nullif(o0, 0) AS a0, o1 / nullif(b1, 0) AS f1, r1 / nullif(o1, 0) AS a1 FROM a
), c AS (
  SELECT r.start_month, l.category,
    coalesce(sum(CASE WHEN l.order_date >= CAST(r.end_month - INTERVAL 11 MONTH AS DATE) THEN l.net END), 0)
      - coalesce(sum(CASE WHEN l.order_date < CAST(r.end_month - INTERVAL 11 MONTH AS DATE) THEN l.net END), 0) AS change
  FROM runs r JOIN valid_lines l ON l.category IS NOT NULL
    AND l.order_date >= CAST(r.end_month - INTERVAL 23 MONTH AS DATE) AND l.order_date < CAST(r.end_month + INTERVAL 1 MONTH AS DATE)
  GROUP BY ALL
), worst AS (SELECT start_month, arg_min(category, (change, category)) AS worst_category, min(change) AS worst_change
             FROM c WHERE change < 0 GROUP BY ALL)
SELECT runs.start_month, runs.end_month, coalesce(r1, 0) - coalesce(r0, 0) AS revenue_change,
  (b1 - b0) * f0 * a0 AS buyer_effect, b1 * (f1 - f0) * a0 AS frequency_effect, b1 * f1 * (a1 - a0) AS aov_effect,
  worst_category, CAST(worst_change AS DOUBLE) AS worst_category_change
FROM runs LEFT JOIN e USING (start_month, end_month) LEFT JOIN worst USING (start_month)
