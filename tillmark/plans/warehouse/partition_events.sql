SELECT event_ts::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT event_id) AS event_count, max(received_ts) AS last_received_ts
FROM shop_events
GROUP BY ALL
