SELECT p.purchase_id, p.shopper_id, count(*) AS week_count,
       sum(coalesce(o.total_cents, 0))::BIGINT AS week_cents, max(o.total_cents) AS week_max_cents
FROM purchases p JOIN purchases o
  ON p.shopper_id = o.shopper_id
 AND o.placed_ts > p.placed_ts - INTERVAL 168 HOURS AND o.placed_ts <= p.placed_ts
GROUP BY ALL
