WITH p AS (
  SELECT brand, date_trunc('month', order_date) AS m, sum(quantity) AS units, sum(net) AS net
  FROM valid_lines WHERE brand IS NOT NULL GROUP BY ALL
), q AS (SELECT brand, ln(CAST(net AS DOUBLE) / units) AS x, ln(CAST(units AS DOUBLE)) AS y FROM p
         WHERE units > 0 AND CAST(net AS DOUBLE) / units > 0),
a AS (SELECT brand, count(*) AS n_points, regr_slope(y, x) AS s, regr_intercept(y, x) AS i, regr_r2(y, x) AS r2,
             min(x) = max(x) AS xc, min(y) = max(y) AS yc FROM q GROUP BY ALL)
SELECT brand, n_points, CASE WHEN n_points >= 3 AND NOT xc THEN s END AS elasticity,
  CASE WHEN n_points >= 3 AND NOT xc THEN i END AS intercept,
  CASE WHEN n_points >= 3 AND NOT xc AND NOT yc THEN r2 END AS r2
FROM a
