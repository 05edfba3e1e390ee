WITH once AS (SELECT DISTINCT * FROM shop_events)
SELECT e.event_id AS error_id, o.event_id, o.event_type,
       epoch_us(e.event_ts) - epoch_us(o.event_ts) AS gap_micros
FROM once e JOIN once o
  ON e.device_id = o.device_id
 AND o.event_ts BETWEEN e.event_ts - INTERVAL 10 MINUTES AND e.event_ts
WHERE e.event_type = 'error' AND e.event_id <> o.event_id
