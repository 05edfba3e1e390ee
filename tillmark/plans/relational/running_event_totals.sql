WITH once AS (
    SELECT DISTINCT *, CASE WHEN isfinite(latency_ms) AND latency_ms >= 0 THEN latency_ms END AS ms
    FROM shop_events
    WHERE shopper_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT event_id, shopper_id,
       (sum(coalesce(amount_cents, 0)) OVER timeline)::BIGINT AS running_cents,
       avg(ms) OVER (timeline ROWS 4 PRECEDING) AS moving_mean_ms,
       max(ms) OVER (timeline ROWS 4 PRECEDING) AS moving_max_ms
FROM once
WINDOW timeline AS (PARTITION BY shopper_id ORDER BY event_ts, event_id)
