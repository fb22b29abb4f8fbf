WITH v AS (SELECT DISTINCT visitor_id, session_no, product_id FROM sessions WHERE event_type = 'product_view' AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS sessions
FROM v x JOIN v y ON x.visitor_id = y.visitor_id AND x.session_no = y.session_no AND x.product_id < y.product_id
GROUP BY ALL HAVING count(*) >= 20
