SELECT event_type, count(*) AS value_count,
       quantile_cont(latency_ms, 0.5) AS p50,
       quantile_cont(latency_ms, 0.9) AS p90,
       quantile_cont(latency_ms, 0.99) AS p99
FROM (SELECT DISTINCT * FROM shop_events)
WHERE isfinite(latency_ms) AND latency_ms >= 0
GROUP BY event_type
