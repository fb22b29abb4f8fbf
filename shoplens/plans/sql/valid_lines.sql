-- Valid order lines: one per (order_id, line_no), known order, positive quantity,
-- non-null product; brand trimmed and lower-cased; exact gross and net.
SELECT l.order_id, l.line_no, CAST(o.order_ts AS DATE) AS order_date, o.customer_id,
       l.product_id, lower(trim(p.brand)) AS brand, p.category, l.quantity, l.unit_price,
       l.discount_rate, l.promo_id,
       CAST(l.quantity * l.unit_price AS DECIMAL(23,2)) AS gross,
       CAST(CAST(l.quantity * l.unit_price AS DECIMAL(23,2)) * (1 - l.discount_rate)
            AS DECIMAL(30,6)) AS net
FROM (SELECT DISTINCT ON (order_id, line_no) * FROM order_lines) l
JOIN shop_orders o ON o.order_id = l.order_id
LEFT JOIN products p ON p.product_id = l.product_id
WHERE l.quantity > 0 AND l.product_id IS NOT NULL
