WITH c AS (
  SELECT customer_id, product_id, arg_max(event_type, (event_time, event_id)) AS last_type, max(event_time) AS added_at
  FROM valid_events
  WHERE event_type IN ('add_to_cart', 'remove_from_cart') AND customer_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY ALL
)
SELECT c.customer_id, c.product_id, lower(trim(v.email)) AS email_key, c.added_at, p.product_name, p.list_price
FROM c JOIN products p USING (product_id)
JOIN profile_versions v ON v.customer_id = c.customer_id AND v.is_current
WHERE c.last_type = 'add_to_cart' AND c.added_at >= TIMESTAMP '2024-12-02'
  AND (p.discontinued_on IS NULL OR p.discontinued_on > DATE '2025-01-01')
  AND v.marketing_opt_in AND lower(trim(v.email)) <> ''
  AND NOT EXISTS (FROM valid_lines l JOIN shop_orders o ON o.order_id = l.order_id AND o.customer_id = l.customer_id
                  WHERE l.customer_id = c.customer_id AND l.product_id = c.product_id AND o.order_ts >= c.added_at)
