SELECT channel, count(*) AS purchase_count, avg(total_cents) AS mean_cents,
       stddev_samp(total_cents) AS stddev_cents, stddev_samp(weight_kg) AS stddev_kg,
       CASE WHEN count(DISTINCT total_cents) > 1 AND count(DISTINCT weight_kg) > 1
            THEN corr(total_cents, weight_kg) END AS correlation
FROM purchases
WHERE total_cents IS NOT NULL AND isfinite(weight_kg)
GROUP BY channel
