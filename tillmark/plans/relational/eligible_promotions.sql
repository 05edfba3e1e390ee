SELECT purchase_id, promo_id, percent_off
FROM purchases JOIN promotions
  ON placed_ts >= starts_ts
 AND (ends_ts IS NULL OR ends_ts > placed_ts)
 AND (country IS NULL OR country = ship_to.country)
 AND (min_cents IS NULL OR min_cents <= total_cents)
