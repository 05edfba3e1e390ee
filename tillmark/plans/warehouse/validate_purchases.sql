WITH lines AS (
    SELECT purchase_id, count(*) AS line_count, sum(quantity::HUGEINT * unit_cents) AS line_cents,
           bool_or(product_id IS NULL OR coalesce(quantity, 0) <= 0 OR coalesce(unit_cents, -1) < 0)
               AS bad_line
    FROM (SELECT DISTINCT * FROM purchase_lines)
    GROUP BY purchase_id
), checked AS (
    SELECT purchase_id, CASE WHEN order_ref IS NULL THEN 'no_purchase' ELSE concat_ws(',',
        CASE WHEN line_count IS NULL THEN 'no_lines' END,
        CASE WHEN coalesce(status, '') NOT IN ('placed', 'shipped', 'delivered', 'cancelled')
             THEN 'bad_status' END,
        CASE WHEN coalesce(total_cents, -1) < 0 THEN 'bad_total' END,
        CASE WHEN bad_line THEN 'bad_line' END,
        CASE WHEN total_cents >= 0 AND NOT bad_line AND total_cents <> line_cents
             THEN 'total_mismatch' END,
        CASE WHEN delivered_ts < placed_ts THEN 'early_delivery' END) END AS violations
    FROM purchases FULL JOIN lines USING (purchase_id)
)
SELECT purchase_id, violations = '' AS is_valid, violations FROM checked
