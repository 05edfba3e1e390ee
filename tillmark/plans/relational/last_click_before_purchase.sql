WITH once AS (SELECT DISTINCT * FROM shop_events)
SELECT p.event_id, p.shopper_id, p.event_ts, c.event_id AS click_id, c.event_ts AS click_ts
FROM (FROM once WHERE event_type = 'purchase') p
LEFT JOIN (FROM once WHERE event_type = 'click') c
  ON p.shopper_id = c.shopper_id AND c.event_ts <= p.event_ts
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY c.event_ts DESC, c.event_id DESC) = 1
