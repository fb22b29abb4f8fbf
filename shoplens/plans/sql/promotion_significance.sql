WITH ac AS (SELECT promo_id, lower(trim(brand)) AS brand, start_date, end_date FROM promotions WHERE brand IS NOT NULL),
c AS (SELECT *, CAST(start_date - CAST(end_date - start_date AS INTEGER) AS DATE) AS pre_start FROM ac WHERE end_date <= DATE '2025-01-01'),
s AS (
  SELECT c.promo_id, v.brand, v.brand = c.brand AS own,
    EXISTS (SELECT 1 FROM ac o WHERE o.brand = v.brand AND o.start_date < c.end_date AND o.end_date > c.pre_start) AS promoted,
    coalesce(sum(v.net) FILTER (WHERE v.order_date < c.start_date), 0) AS pre, coalesce(sum(v.net) FILTER (WHERE v.order_date >= c.start_date), 0) AS now
  FROM c JOIN valid_lines v ON v.order_date >= c.pre_start AND v.order_date < c.end_date AND v.brand IS NOT NULL GROUP BY ALL
), usable AS (
  SELECT promo_id FROM c WHERE pre_start >= DATE '2022-01-01' AND NOT EXISTS (
    SELECT 1 FROM ac o WHERE o.brand = c.brand AND o.promo_id <> c.promo_id AND o.start_date < c.start_date AND o.end_date > c.pre_start)
), shop AS (SELECT promo_id, sum(pre) AS pre, sum(now) AS now FROM s WHERE NOT promoted GROUP BY ALL),
lifts AS (
  SELECT promo_id, s.pre * CAST(shop.now AS DOUBLE) / nullif(CAST(shop.pre AS DOUBLE), 0) AS expected, s.now
  FROM s JOIN shop USING (promo_id) JOIN usable USING (promo_id) WHERE own
), lift AS (SELECT promo_id, (now - expected) / expected AS lift FROM lifts WHERE expected <> 0),
e AS (
  SELECT a.promo_id, a.now, a.pre * CAST(sum(b.now) AS DOUBLE) / nullif(CAST(sum(b.pre) AS DOUBLE), 0) AS expected
  FROM s a JOIN s b ON a.promo_id = b.promo_id AND a.brand <> b.brand WHERE NOT a.promoted AND NOT b.promoted GROUP BY a.promo_id, a.brand, a.now, a.pre
), placebo AS (SELECT promo_id, (now - expected) / expected AS placebo FROM e WHERE expected <> 0)
SELECT promo_id, lift, count(placebo) AS placebos, median(placebo) AS placebo_median,
  (1 + count(*) FILTER (WHERE placebo >= lift)) / (1 + count(placebo)) AS p_value
FROM lift LEFT JOIN placebo USING (promo_id) GROUP BY ALL
