SELECT received_ts::DATE AS received_date,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT shopper_id) AS shopper_count,
       count(DISTINCT device_id) AS device_count,
       count(DISTINCT product_id) AS product_count,
       count(DISTINCT (shopper_id, product_id))
           FILTER (shopper_id IS NOT NULL AND product_id IS NOT NULL) AS pair_count
FROM shop_events
GROUP BY ALL
