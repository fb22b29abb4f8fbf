WITH c AS (
  SELECT promo_id, lower(trim(brand)) AS brand, start_date, end_date, CAST(start_date - CAST(end_date - start_date AS INTEGER) AS DATE) AS pre_start
  FROM promotions WHERE brand IS NOT NULL AND end_date <= DATE '2025-01-01'
), cats AS (SELECT DISTINCT lower(trim(brand)) AS brand, category FROM products WHERE brand IS NOT NULL),
o AS (
  SELECT c.promo_id, sum(CASE WHEN l.order_date < c.start_date THEN l.net END) AS op,
         sum(CASE WHEN l.order_date >= c.start_date THEN l.net END) AS od
  FROM c JOIN cats k ON k.brand = c.brand
  JOIN valid_lines l ON l.category = k.category AND l.order_date >= c.pre_start AND l.order_date < c.end_date
   AND (l.brand IS NULL OR l.brand <> c.brand)
  GROUP BY ALL
), j AS (SELECT c.promo_id, c.pre_start >= DATE '2022-01-01' AS ok, CAST(coalesce(op, 0) AS DECIMAL(38,6)) AS op,
                CAST(coalesce(od, 0) AS DECIMAL(38,6)) AS od FROM c LEFT JOIN o USING (promo_id))
SELECT promo_id, CASE WHEN ok THEN op END AS other_pre, CASE WHEN ok THEN od END AS other_during,
  CASE WHEN ok THEN CAST(od - op AS DECIMAL(38,6)) END AS halo_change,
  CASE WHEN ok THEN CAST(od AS DOUBLE) / nullif(CAST(op AS DOUBLE), 0) - 1 END AS halo_ratio
FROM j
