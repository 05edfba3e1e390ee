WITH seen AS (SELECT DISTINCT received_ts::DATE AS seen_date, shopper_id FROM shop_events)
SELECT received_date,
       count(DISTINCT shopper_id) FILTER (seen_date = received_date) AS active_1d,
       count(DISTINCT shopper_id) FILTER (seen_date > received_date - 7) AS active_7d,
       count(DISTINCT shopper_id) AS active_28d
FROM (SELECT DISTINCT seen_date AS received_date FROM seen)
JOIN seen ON seen_date BETWEEN received_date - 27 AND received_date
GROUP BY received_date
