SELECT purchase_id,
       (sign(total_cents) * ((abs(total_cents::HUGEINT) + 50) // 100 * 100))::BIGINT
           AS rounded_cents,
       CASE WHEN total_cents > 0 THEN ln(total_cents) END AS log_total,
       (total_cents::HUGEINT - min(total_cents) OVER ())
           / nullif(max(total_cents::HUGEINT) OVER () - min(total_cents) OVER (), 0)
           AS scaled_total,
       CASE WHEN isnan(weight_kg) THEN NULL
            WHEN weight_kg < 0 THEN 0
            WHEN weight_kg >= 10 THEN 21
            ELSE floor(weight_kg * 2)::INTEGER + 1 END AS weight_bucket
FROM purchases
