WITH on_time AS (
    SELECT DISTINCT * FROM shop_events
    WHERE received_ts BETWEEN event_ts AND event_ts + INTERVAL 2 HOURS
)
SELECT date_trunc('hour', event_ts) AS window_start, event_type, count(*) AS event_count,
       sum(coalesce(amount_cents, 0))::BIGINT AS amount_cents
FROM on_time
GROUP BY ALL
