SELECT shopper_id, email, segment
FROM shoppers s
WHERE EXISTS (FROM shop_events e WHERE e.shopper_id = s.shopper_id AND event_type = 'cart')
  AND NOT EXISTS (
      FROM purchases p WHERE p.shopper_id = s.shopper_id AND status IS DISTINCT FROM 'cancelled')
