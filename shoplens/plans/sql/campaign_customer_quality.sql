WITH f AS (
  SELECT customer_id, arg_min(order_id, (order_ts, order_id)) AS order_id, CAST(min(order_ts) AS DATE) AS day
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY ALL
), c AS (
  SELECT f.customer_id, f.order_id, f.day, count(o.order_id) > 0 AS returned, coalesce(sum(o.total_amount), 0) AS revenue
  FROM f LEFT JOIN shop_orders o ON o.customer_id = f.customer_id AND CAST(o.order_ts AS DATE) BETWEEN f.day + 1 AND f.day + 90
  WHERE f.day + 90 < DATE '2025-01-01' GROUP BY ALL
), won AS (
  SELECT p.promo_id, count(*) AS n, count_if(c.returned) AS returned, sum(c.revenue) AS revenue
  FROM promotions p JOIN c ON EXISTS (FROM valid_lines l WHERE l.order_id = c.order_id AND l.promo_id = p.promo_id)
  GROUP BY ALL
), plain AS (
  SELECT c.* FROM c WHERE order_id IN (SELECT order_id FROM valid_lines GROUP BY order_id HAVING count(promo_id) = 0)
), others AS (
  SELECT p.promo_id, count(*) AS n, count_if(c.returned) AS returned, sum(c.revenue) AS revenue
  FROM promotions p JOIN plain c ON c.day >= p.start_date AND c.day < p.end_date GROUP BY ALL
)
SELECT p.promo_id, coalesce(w.n, 0) AS won, coalesce(w.returned, 0) AS won_returned,
       w.returned / w.n AS won_return_rate, CAST(w.revenue AS DOUBLE) / w.n AS won_later_revenue,
       coalesce(o.n, 0) AS others, coalesce(o.returned, 0) AS others_returned,
       o.returned / o.n AS others_return_rate, CAST(o.revenue AS DOUBLE) / o.n AS others_later_revenue
FROM promotions p LEFT JOIN won w USING (promo_id) LEFT JOIN others o USING (promo_id)
