WITH on_time AS (
    SELECT DISTINCT * FROM shop_events
    WHERE received_ts BETWEEN event_ts AND event_ts + INTERVAL 2 HOURS
)
SELECT c.event_id AS cart_event_id, p.event_id AS purchase_event_id, c.device_id,
       epoch_us(p.event_ts) - epoch_us(c.event_ts) AS gap_micros
FROM (FROM on_time WHERE event_type = 'cart' AND device_id IS NOT NULL) c
LEFT JOIN (FROM on_time WHERE event_type = 'purchase') p
  ON c.device_id = p.device_id AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 1 HOUR
