WITH visits AS (
    SELECT DISTINCT event_id, event_ts, coalesce('s' || shopper_id, 'd' || device_id) AS visitor
    FROM shop_events
    WHERE visitor IS NOT NULL AND event_ts IS NOT NULL
), paused AS (
    SELECT *, event_ts > lag(event_ts) OVER timeline + INTERVAL 30 MINUTES AS after_pause
    FROM visits
    WINDOW timeline AS (PARTITION BY visitor ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER timeline AS pauses
    FROM paused
    WINDOW timeline AS (PARTITION BY visitor ORDER BY event_ts, event_id)
)
SELECT event_id, first_value(event_id) OVER visit AS session_id, row_number() OVER visit AS step_no,
       count(*) OVER (PARTITION BY visitor, pauses) AS session_events
FROM numbered
WINDOW visit AS (PARTITION BY visitor, pauses ORDER BY event_ts, event_id)
