SELECT purchase_id,
       coalesce(nullif(translate(trim(ship_to.country, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''), 'UNKNOWN') AS country,
       CASE WHEN regexp_full_match(ship_to.postcode, '[0-9]{1,9}')
            THEN try_cast(ship_to.postcode AS INTEGER) END AS postcode_number,
       (total_cents::DECIMAL(19, 0) * 0.01)::DECIMAL(19, 2) AS total,
       CASE WHEN total_cents >= 20000 THEN 'large'
            WHEN total_cents >= 2000 THEN 'medium'
            WHEN total_cents IS NOT NULL THEN 'small' END AS size_band
FROM purchases
