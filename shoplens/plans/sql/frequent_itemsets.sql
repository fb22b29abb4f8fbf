WITH b AS (SELECT DISTINCT order_id, product_id FROM valid_lines),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s1 AS (SELECT [product_id] AS items, count(*) AS orders FROM b GROUP BY product_id),
s2 AS (SELECT [x.product_id, y.product_id] AS items, count(*) AS orders FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL),
s3 AS (SELECT [x.product_id, y.product_id, z.product_id] AS items, count(*) AS orders FROM b x
       JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
       JOIN b z ON z.order_id = x.order_id AND y.product_id < z.product_id GROUP BY ALL),
a AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT CAST(items AS BIGINT[]) AS items, CAST(len(items) AS INT) AS size, orders, orders / n AS support
FROM a, n WHERE orders * 1000 >= n
