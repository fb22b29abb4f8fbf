WITH p AS (
  SELECT brand, date_trunc('month', order_date) AS m, sum(quantity) AS units, sum(net) AS net
  FROM valid_lines WHERE brand IS NOT NULL GROUP BY ALL
), q AS (SELECT brand, ln(CAST(net AS DOUBLE) / units) AS x, ln(CAST(units AS DOUBLE)) AS y FROM p
         WHERE units > 0 AND CAST(net AS DOUBLE) / units > 0),
e AS (SELECT brand, CASE WHEN count(*) >= 3 AND min(x) <> max(x) THEN regr_slope(y, x) END AS elasticity FROM q GROUP BY ALL),
c AS (SELECT e.brand, e.elasticity, d, pow(1 - d, e.elasticity) * (0.6 - d) AS idx
      FROM e, (SELECT round(i * 0.05, 2) AS d FROM range(11) t(i)))
SELECT brand, elasticity, CASE WHEN elasticity IS NOT NULL THEN arg_max(d, (idx, -d)) END AS best_discount,
  CASE WHEN elasticity IS NOT NULL THEN max(idx) END AS profit_index,
  CASE WHEN elasticity IS NOT NULL THEN max(idx) / 0.6 - 1 END AS uplift
FROM c GROUP BY brand, elasticity
