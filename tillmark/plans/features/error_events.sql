SELECT event_id, received_ts, device_id, url
FROM shop_events
WHERE event_type = 'error' AND received_ts >= '2025-01-01' AND received_ts < '2025-02-01'
