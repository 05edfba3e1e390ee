WITH used AS (
    SELECT channel, distance_km AS km, weight_kg AS kg,
           (epoch_us(delivered_ts) - epoch_us(placed_ts)) / 3600000000 AS elapsed
    FROM purchases
    WHERE delivered_ts > placed_ts AND isfinite(distance_km) AND isfinite(weight_kg)
), models AS (
    SELECT channel, count(*) AS purchase_count,
           CASE WHEN count(*) >= 10 AND min(km) < max(km) AND min(kg) < max(kg)
                 AND 1 - corr(km, kg) ** 2 > 1e-12
                THEN var_pop(km) * var_pop(kg) - covar_pop(km, kg) ** 2 END AS determinant,
           (covar_pop(km, elapsed) * var_pop(kg) - covar_pop(kg, elapsed) * covar_pop(km, kg))
               / determinant AS hours_per_km,
           (covar_pop(kg, elapsed) * var_pop(km) - covar_pop(km, elapsed) * covar_pop(km, kg))
               / determinant AS hours_per_kg,
           avg(elapsed) - hours_per_km * avg(km) - hours_per_kg * avg(kg) AS base_hours
    FROM used
    GROUP BY channel
)
SELECT models.channel, purchase_count, base_hours, hours_per_km, hours_per_kg,
       sqrt(avg((elapsed - base_hours - hours_per_km * km - hours_per_kg * kg) ** 2)) AS rmse_hours
FROM models JOIN used ON models.channel IS NOT DISTINCT FROM used.channel
GROUP BY ALL
