SELECT date_trunc('week', placed_ts)::DATE AS week_start,
       coalesce(sum(total_cents) FILTER (channel = 'web'), 0)::BIGINT AS web,
       coalesce(sum(total_cents) FILTER (channel = 'app'), 0)::BIGINT AS app,
       coalesce(sum(total_cents) FILTER (channel = 'kiosk'), 0)::BIGINT AS kiosk,
       coalesce(sum(total_cents) FILTER (channel = 'phone'), 0)::BIGINT AS phone,
       coalesce(sum(total_cents) FILTER (channel = 'market'), 0)::BIGINT AS market,
       coalesce(sum(total_cents), 0)::BIGINT - web - app - kiosk - phone - market AS other
FROM purchases
WHERE status IS DISTINCT FROM 'cancelled'
GROUP BY week_start
