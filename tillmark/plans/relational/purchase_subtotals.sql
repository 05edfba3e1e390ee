SELECT grouping(placed_month, channel, status)::INTEGER AS grouping_level,
       placed_month, channel, status, count(*) AS purchase_count,
       sum(coalesce(total_cents, 0))::BIGINT AS total_cents
FROM (SELECT *, date_trunc('month', placed_ts)::DATE AS placed_month FROM purchases)
GROUP BY CUBE (placed_month, channel, status)
HAVING count(*) > 0
