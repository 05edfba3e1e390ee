WITH paths AS (
    SELECT event_ts::DATE AS event_date, shopper_id,
           string_agg(event_type[1], '' ORDER BY event_ts, event_id) AS path
    FROM shop_events
    WHERE shopper_id IS NOT NULL AND event_ts IS NOT NULL
      AND event_type IN ('view', 'cart', 'purchase')
    GROUP BY ALL
)
SELECT event_date, count(*) AS viewed,
       count(*) FILTER (path LIKE '%v%c%') AS carted,
       count(*) FILTER (path LIKE '%v%c%p%') AS purchased,
       purchased / viewed AS conversion
FROM paths
WHERE path LIKE '%v%'
GROUP BY event_date
