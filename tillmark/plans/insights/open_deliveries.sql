WITH used AS (
    FROM purchases WHERE delivered_ts > placed_ts
), loads AS (
    SELECT p.purchase_id, p.channel, p.placed_ts, count(*) AS open_count
    FROM used p JOIN used o
      ON p.channel IS NOT DISTINCT FROM o.channel
     AND o.placed_ts <= p.placed_ts AND p.placed_ts < o.delivered_ts
    GROUP BY ALL
)
SELECT channel, placed_ts::DATE AS placed_date, count(*) AS placed_count,
       max(open_count) AS peak_open, first(placed_ts ORDER BY open_count DESC, placed_ts) AS peak_ts
FROM loads
GROUP BY ALL
