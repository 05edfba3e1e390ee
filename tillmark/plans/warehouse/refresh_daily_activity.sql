SELECT event_ts::DATE AS event_date, event_type, count(*) AS event_count,
       count(DISTINCT shopper_id) AS shopper_count,
       count(*) FILTER (received_ts::DATE > event_ts::DATE) AS late_count,
       sum(coalesce(amount_cents, 0))::BIGINT AS amount_cents
FROM (SELECT DISTINCT * FROM shop_events)
GROUP BY ALL
