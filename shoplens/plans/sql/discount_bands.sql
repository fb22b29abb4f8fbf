WITH b AS (SELECT CAST(x AS DECIMAL(5,4)) AS band_lower FROM (VALUES ('0'), ('0.05'), ('0.10'), ('0.20'), ('0.30')) t(x)),
r AS (SELECT DISTINCT order_id, line_no FROM return_requests WHERE lower(trim(status)) IN ('approved', 'refunded') AND line_no IS NOT NULL),
l AS (
  SELECT v.*, r.order_id IS NOT NULL AS ret,
    CASE WHEN discount_rate > 1 OR discount_rate < 0 THEN NULL WHEN discount_rate >= 0.30 THEN 0.30 WHEN discount_rate >= 0.20 THEN 0.20
         WHEN discount_rate >= 0.10 THEN 0.10 WHEN discount_rate >= 0.05 THEN 0.05 ELSE 0 END AS bl
  FROM valid_lines v LEFT JOIN r USING (order_id, line_no)
), a AS (
  SELECT CAST(bl AS DECIMAL(5,4)) AS band_lower, count(*) AS lines, sum(quantity) AS units, sum(gross) AS gross,
         sum(net) AS net, count(*) FILTER (WHERE ret) AS returned
  FROM l WHERE bl IS NOT NULL GROUP BY ALL
)
SELECT b.band_lower, CAST(coalesce(lines, 0) AS BIGINT) AS lines, CAST(coalesce(units, 0) AS BIGINT) AS units,
  CAST(coalesce(gross, 0) AS DECIMAL(38,2)) AS gross, CAST(coalesce(gross - net, 0) AS DECIMAL(38,6)) AS discount_cost,
  CAST(coalesce(net, 0) AS DECIMAL(38,6)) AS net, CAST(units AS DOUBLE) / nullif(lines, 0) AS units_per_line,
  CAST(returned AS DOUBLE) / nullif(lines, 0) AS returned_share
FROM b LEFT JOIN a USING (band_lower)
