-- Valid clickstream events: known type, time inside [2022-01-01, 2025-01-01),
-- one row per event_id (earliest received copy; ties broken on every column).
SELECT event_id, visitor_id, customer_id, event_time, event_type, product_id, order_id,
       page_url, utm_source, device, search_query, payload, received_at, event_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY received_at NULLS FIRST, visitor_id NULLS FIRST, customer_id NULLS FIRST,
               event_time NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST,
               order_id NULLS FIRST, page_url NULLS FIRST, utm_source NULLS FIRST,
               device NULLS FIRST, search_query NULLS FIRST, payload NULLS FIRST) AS rn
  FROM (
    SELECT event_id, visitor_id, customer_id, event_time, lower(trim(event_type)) AS event_type,
           product_id, order_id, page_url, utm_source, device, search_query, payload,
           received_at, CAST(event_time AS DATE) AS event_date
    FROM web_events
    WHERE event_time IS NOT NULL
      AND event_time >= TIMESTAMP '2022-01-01' AND event_time < TIMESTAMP '2025-01-01'
      AND lower(trim(event_type)) IN ('page_view', 'product_view', 'search', 'add_to_cart',
          'remove_from_cart', 'login', 'sign_up', 'begin_checkout', 'purchase')
  )
) WHERE rn = 1
