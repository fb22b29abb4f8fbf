WITH e AS (
  SELECT product_id, count(*) FILTER (WHERE event_type = 'product_view') AS views,
    count(DISTINCT CASE WHEN event_type = 'product_view' THEN visitor_id END) AS viewers,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts
  FROM valid_events WHERE product_id IS NOT NULL AND event_type IN ('product_view', 'add_to_cart') GROUP BY ALL
), u AS (SELECT product_id, sum(quantity) AS units_sold FROM valid_lines GROUP BY ALL)
SELECT coalesce(e.product_id, u.product_id) AS product_id, CAST(coalesce(views, 0) AS BIGINT) AS views,
  CAST(coalesce(viewers, 0) AS BIGINT) AS viewers, CAST(coalesce(carts, 0) AS BIGINT) AS carts,
  CAST(coalesce(units_sold, 0) AS BIGINT) AS units_sold, CAST(coalesce(carts, 0) AS DOUBLE) / nullif(views, 0) AS view_to_cart
FROM e FULL JOIN u ON e.product_id = u.product_id
