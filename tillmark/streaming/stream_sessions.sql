WITH on_time AS (
    SELECT DISTINCT * FROM shop_events
    WHERE received_ts BETWEEN event_ts AND event_ts + INTERVAL 2 HOURS
), paused AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY shopper_id ORDER BY event_ts)
                         + INTERVAL 30 MINUTES AS after_pause
    FROM on_time
    WHERE shopper_id IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY shopper_id ORDER BY event_ts) AS pauses
    FROM paused
)
SELECT shopper_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM numbered
GROUP BY shopper_id, pauses
