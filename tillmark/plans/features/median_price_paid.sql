WITH reached AS (
    SELECT product_id, unit_cents,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY unit_cents) AS units_so_far,
           (sum(quantity) OVER (PARTITION BY product_id))::BIGINT AS units
    FROM (SELECT DISTINCT * FROM purchase_lines)
    WHERE product_id IS NOT NULL AND unit_cents IS NOT NULL AND quantity > 0
)
SELECT product_id, units, min(unit_cents) AS median_unit_cents
FROM reached
WHERE 2 * units_so_far >= units
GROUP BY ALL
