SELECT purchase_id, channel, status, total_cents, ship_to.postcode AS postcode
FROM purchases
WHERE total_cents BETWEEN 1000 AND 50000
  AND channel IN ('web', 'app')
  AND regexp_full_match(ship_to.postcode, '[0-9]{5}')
  AND delivered_ts IS NULL
  AND status IS DISTINCT FROM 'cancelled'
