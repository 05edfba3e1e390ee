SELECT DISTINCT event_id, received_ts, event_ts, shopper_id, event_type FROM shop_events
