SELECT coalesce(p.purchase_id, l.purchase_id) AS purchase_id,
       CASE WHEN p.purchase_id IS NULL THEN 'line_only'
            WHEN l.purchase_id IS NULL THEN 'purchase_only'
            ELSE 'both' END AS side,
       order_ref, line_no, product_id, quantity
FROM purchases p FULL JOIN purchase_lines l ON p.purchase_id = l.purchase_id
