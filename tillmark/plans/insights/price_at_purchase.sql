SELECT purchase_id, line_no, price_id, price_cents AS list_cents,
       (price_cents - unit_cents) * quantity AS markdown_cents
FROM (SELECT DISTINCT * FROM purchase_lines) l
JOIN purchases USING (purchase_id)
LEFT JOIN price_history h ON l.product_id = h.product_id AND valid_from <= placed_ts
QUALIFY row_number() OVER (
    PARTITION BY purchase_id, line_no ORDER BY valid_from DESC, price_id DESC) = 1
