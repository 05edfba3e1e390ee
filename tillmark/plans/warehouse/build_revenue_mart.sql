SELECT placed_ts::DATE AS placed_date, category_id, segment, category_name,
       count(DISTINCT purchase_id) AS purchase_count, sum(quantity)::BIGINT AS units,
       sum(quantity * unit_cents)::BIGINT AS revenue_cents
FROM (SELECT DISTINCT * FROM purchase_lines)
JOIN purchases USING (purchase_id)
LEFT JOIN products USING (product_id)
LEFT JOIN categories USING (category_id)
LEFT JOIN shoppers USING (shopper_id)
WHERE quantity > 0 AND unit_cents IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
GROUP BY ALL
