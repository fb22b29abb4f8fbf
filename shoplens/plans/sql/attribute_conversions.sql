WITH p AS (SELECT * FROM valid_events WHERE event_type = 'purchase'),
m AS (
  SELECT p.event_id, p.visitor_id, p.order_id, p.event_time,
    (SELECT max((t.event_time, t.event_id, t.utm_source)) FROM valid_events t
     WHERE t.visitor_id = p.visitor_id AND t.utm_source IS NOT NULL
       AND (t.event_time, t.event_id) < (p.event_time, p.event_id)) AS tch
  FROM p
)
SELECT event_id, visitor_id, order_id,
  CASE WHEN tch[1] >= event_time - INTERVAL 24 HOUR THEN tch[2] END AS touch_event_id,
  CASE WHEN tch[1] >= event_time - INTERVAL 24 HOUR THEN tch[3] END AS utm_source,
  CASE WHEN tch[1] >= event_time - INTERVAL 24 HOUR THEN epoch_us(event_time) / 1e6 - epoch_us(tch[1]) / 1e6 END AS seconds_since_touch
FROM m
