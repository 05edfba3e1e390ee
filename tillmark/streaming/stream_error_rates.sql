WITH on_time AS (
    SELECT DISTINCT * FROM shop_events
    WHERE received_ts BETWEEN event_ts AND event_ts + INTERVAL 2 HOURS
), placed AS (
    SELECT event_type,
           time_bucket(INTERVAL 15 MINUTES, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM on_time
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'error') AS error_count,
       error_count / event_count AS error_rate
FROM placed
GROUP BY window_start
