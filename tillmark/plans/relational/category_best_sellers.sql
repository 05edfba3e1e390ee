WITH sales AS (
    SELECT product_id, sum(quantity * unit_cents)::BIGINT AS revenue_cents
    FROM (SELECT DISTINCT * FROM purchase_lines)
    WHERE quantity > 0 AND unit_cents IS NOT NULL
    GROUP BY product_id
)
SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY revenue_cents DESC, product_id)
           AS place,
       product_id, title, revenue_cents
FROM sales JOIN products USING (product_id)
QUALIFY place <= 3
