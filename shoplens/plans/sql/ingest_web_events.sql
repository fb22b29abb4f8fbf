SELECT event_id, visitor_id, customer_id, event_time, event_type, product_id, order_id, page_url, utm_source,
  device, search_query,
  CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
       THEN try_cast(json(payload) AS MAP(VARCHAR, VARCHAR)) END AS attrs,
  received_at, event_date
FROM valid_events
