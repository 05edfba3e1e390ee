SELECT event_ts::DATE::TIMESTAMP AS window_start, category_id, count(*) AS cart_count,
       sum(coalesce(amount_cents, 0))::BIGINT AS cart_cents
FROM (SELECT DISTINCT * FROM shop_events) LEFT JOIN products USING (product_id)
WHERE event_type = 'cart'
GROUP BY ALL
