-- Promoted brand's net before, during and after each finished brand campaign, each range as long
-- as the campaign, against brands with no campaign in any of the three ranges.
WITH ac AS (SELECT promo_id, lower(trim(brand)) AS brand, start_date, end_date FROM promotions WHERE brand IS NOT NULL),
c AS (
  SELECT *, CAST(start_date - CAST(end_date - start_date AS INTEGER) AS DATE) AS pre_start,
    CAST(end_date + CAST(end_date - start_date AS INTEGER) AS DATE) AS post_end
  FROM ac WHERE end_date <= DATE '2025-01-01'
),
d AS (SELECT brand, order_date, sum(net) AS net FROM valid_lines WHERE brand IS NOT NULL GROUP BY ALL),
t AS (
  SELECT c.promo_id,
    sum(CASE WHEN d.order_date < c.start_date THEN d.net END) AS tp,
    sum(CASE WHEN d.order_date >= c.start_date AND d.order_date < c.end_date THEN d.net END) AS td,
    sum(CASE WHEN d.order_date >= c.end_date THEN d.net END) AS tq
  FROM c JOIN d ON d.brand = c.brand AND d.order_date >= c.pre_start AND d.order_date < c.post_end GROUP BY ALL
), ctl AS (
  SELECT c.promo_id,
    sum(CASE WHEN d.order_date < c.start_date THEN d.net END) AS cp,
    sum(CASE WHEN d.order_date >= c.start_date AND d.order_date < c.end_date THEN d.net END) AS cd,
    sum(CASE WHEN d.order_date >= c.end_date THEN d.net END) AS cq
  FROM c JOIN d ON d.order_date >= c.pre_start AND d.order_date < c.post_end
  WHERE NOT EXISTS (SELECT 1 FROM ac o WHERE o.brand = d.brand AND o.start_date < c.post_end AND o.end_date > c.pre_start)
  GROUP BY ALL
), j AS (
  SELECT c.*, coalesce(CAST(tp AS DOUBLE), 0) AS tp, coalesce(CAST(td AS DOUBLE), 0) AS td,
    coalesce(CAST(tq AS DOUBLE), 0) AS tq, coalesce(CAST(cp AS DOUBLE), 0) AS cp,
    coalesce(CAST(cd AS DOUBLE), 0) AS cd, coalesce(CAST(cq AS DOUBLE), 0) AS cq,
    EXISTS (SELECT 1 FROM ac o WHERE o.brand = c.brand AND o.promo_id <> c.promo_id
      AND ((o.start_date < c.start_date AND o.end_date > c.pre_start)
        OR (o.start_date < c.post_end AND o.end_date > c.end_date))) AS own_other
  FROM c LEFT JOIN t USING (promo_id) LEFT JOIN ctl USING (promo_id)
), e AS (
  SELECT *,
    CASE WHEN cp <> 0 AND pre_start >= DATE '2022-01-01' AND NOT own_other THEN tp * cd / cp END AS exp_during,
    CASE WHEN cp <> 0 AND pre_start >= DATE '2022-01-01' AND NOT own_other AND post_end <= DATE '2025-01-01'
      THEN tp * cq / cp END AS exp_post
  FROM j
)
SELECT promo_id, brand, start_date, end_date, tp AS treated_pre, td AS treated_during,
  CASE WHEN post_end <= DATE '2025-01-01' THEN tq END AS treated_post,
  exp_during AS expected_during, exp_post AS expected_post,
  td - exp_during AS incremental_during, tq - exp_post AS post_change,
  CASE WHEN td - exp_during <> 0 THEN (exp_post - tq) / (td - exp_during) END AS payback_share
FROM e
