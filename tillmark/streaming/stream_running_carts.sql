WITH numbered AS (
    SELECT *, count(*) FILTER (event_type = 'purchase')
                  OVER (PARTITION BY shopper_id ORDER BY received_ts, event_id) AS resets
    FROM (SELECT DISTINCT * FROM shop_events WHERE shopper_id IS NOT NULL)
), valued AS (
    SELECT *, coalesce(sum(amount_cents) FILTER (event_type = 'cart') OVER (
        PARTITION BY shopper_id, resets ORDER BY received_ts, event_id), 0)::BIGINT AS cart
    FROM numbered
)
SELECT shopper_id, count(*) AS event_count, max(resets) AS purchase_count,
       last(cart ORDER BY received_ts, event_id) AS cart_cents,
       greatest(max(cart), 0) AS peak_cart_cents,
       last(event_id ORDER BY received_ts, event_id) AS last_event_id
FROM valued
GROUP BY shopper_id
