WITH ac AS (SELECT promo_id, lower(trim(brand)) AS brand, start_date, end_date FROM promotions WHERE brand IS NOT NULL),
c AS (SELECT *, CAST(start_date - CAST(end_date - start_date AS INTEGER) AS DATE) AS pre_start FROM ac WHERE end_date <= DATE '2025-01-01'),
d AS (SELECT brand, order_date, sum(net) AS net FROM valid_lines WHERE brand IS NOT NULL GROUP BY ALL),
brands AS (SELECT DISTINCT brand FROM valid_lines WHERE brand IS NOT NULL),
t AS (
  SELECT c.promo_id,
    sum(CASE WHEN d.order_date < c.start_date THEN d.net END) AS tp, sum(CASE WHEN d.order_date >= c.start_date THEN d.net END) AS td
  FROM c JOIN d ON d.brand = c.brand AND d.order_date >= c.pre_start AND d.order_date < c.end_date GROUP BY ALL
), ctl AS (
  SELECT c.promo_id,
    sum(CASE WHEN d.order_date < c.start_date THEN d.net END) AS cp, sum(CASE WHEN d.order_date >= c.start_date THEN d.net END) AS cd
  FROM c JOIN d ON d.order_date >= c.pre_start AND d.order_date < c.end_date
  WHERE NOT EXISTS (SELECT 1 FROM ac o WHERE o.brand = d.brand AND o.start_date < c.end_date AND o.end_date > c.pre_start)
  GROUP BY ALL
), j AS (
  SELECT c.*, coalesce(CAST(tp AS DOUBLE), 0) AS tp, coalesce(CAST(td AS DOUBLE), 0) AS td,
    coalesce(CAST(cp AS DOUBLE), 0) AS cp, coalesce(CAST(cd AS DOUBLE), 0) AS cd,
    EXISTS (SELECT 1 FROM ac o WHERE o.brand = c.brand AND o.promo_id <> c.promo_id AND o.start_date < c.start_date AND o.end_date > c.pre_start) AS own_pre
  FROM c LEFT JOIN t USING (promo_id) LEFT JOIN ctl USING (promo_id)
), e AS (
  SELECT *, CASE WHEN cp <> 0 AND pre_start >= DATE '2022-01-01' AND NOT own_pre THEN tp * cd / cp END AS expected FROM j
)
SELECT promo_id, brand, start_date, end_date, tp AS treated_pre, td AS treated_during, expected,
  td - expected AS incremental, CASE WHEN expected <> 0 THEN (td - expected) / expected END AS lift
FROM e
