WITH b AS (SELECT DISTINCT order_id, brand FROM valid_lines WHERE brand IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
c AS (SELECT brand, count(*) AS c FROM b GROUP BY ALL),
p AS (SELECT x.brand AS brand_a, y.brand AS brand_b, count(*) AS orders FROM b x JOIN b y ON x.order_id = y.order_id AND x.brand < y.brand
      GROUP BY ALL HAVING count(*) >= 5)
SELECT brand_a, brand_b, orders, orders / n AS support, orders / ca.c AS confidence_ab, orders / cb.c AS confidence_ba,
  (orders / n) / ((ca.c / n) * (cb.c / n)) AS lift
FROM p, n, c ca, c cb WHERE ca.brand = brand_a AND cb.brand = brand_b
