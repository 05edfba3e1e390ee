SELECT event_id, shopper_id,
       lag(event_type) OVER timeline AS previous_type,
       lead(event_type) OVER timeline AS next_type,
       epoch_us(event_ts) - epoch_us(lag(event_ts) OVER timeline) AS gap_micros,
       nth_value(event_id, 2) OVER (
           timeline ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS second_event_id,
       last_value(product_id IGNORE NULLS) OVER timeline AS last_product_id
FROM (SELECT DISTINCT * FROM shop_events)
WHERE shopper_id IS NOT NULL AND event_ts IS NOT NULL
WINDOW timeline AS (PARTITION BY shopper_id ORDER BY event_ts, event_id)
