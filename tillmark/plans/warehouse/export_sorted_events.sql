SELECT row_number() OVER (ORDER BY shopper_id NULLS LAST, event_ts NULLS LAST, event_id) AS row_no,
       event_id, shopper_id, event_ts
FROM (SELECT DISTINCT * FROM shop_events)
