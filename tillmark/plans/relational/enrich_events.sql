SELECT event_id, e.shopper_id, e.product_id,
       s.shopper_id IS NOT NULL AS shopper_known, p.product_id IS NOT NULL AS product_known,
       segment, brand
FROM (SELECT DISTINCT * FROM shop_events) e
LEFT JOIN shoppers s ON e.shopper_id = s.shopper_id
LEFT JOIN products p ON e.product_id = p.product_id
