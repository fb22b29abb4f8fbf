WITH p AS (
  SELECT brand,
    CAST(coalesce(sum(CASE WHEN year(order_date) = 2023 THEN net END), 0) AS DECIMAL(38,6)) AS net_2023,
    CAST(coalesce(sum(CASE WHEN year(order_date) = 2024 THEN net END), 0) AS DECIMAL(38,6)) AS net_2024
  FROM valid_lines WHERE year(order_date) IN (2023, 2024) GROUP BY brand
), c AS (SELECT *, CAST(net_2024 - net_2023 AS DECIMAL(38,6)) AS change FROM p)
SELECT brand, net_2023, net_2024, change,
  CAST(net_2024 AS DOUBLE) / nullif(CAST(net_2023 AS DOUBLE), 0) - 1 AS growth,
  CAST(change AS DOUBLE) / nullif(CAST(sum(change) OVER () AS DOUBLE), 0) AS share_of_change,
  CAST(row_number() OVER (ORDER BY change, brand NULLS LAST) AS INT) AS rank
FROM c
