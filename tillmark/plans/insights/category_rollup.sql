WITH RECURSIVE subtree(top_id, member_id) AS (
    SELECT category_id, category_id FROM categories
    UNION
    SELECT top_id, category_id FROM subtree JOIN categories ON parent_id = member_id
), sold AS (
    SELECT DISTINCT * FROM purchase_lines WHERE quantity > 0
)
SELECT top_id AS category_id, count(DISTINCT member_id) AS category_count,
       count(DISTINCT products.product_id) AS product_count,
       coalesce(sum(quantity * unit_cents), 0)::BIGINT AS revenue_cents
FROM subtree
LEFT JOIN products ON products.category_id = member_id
LEFT JOIN sold ON sold.product_id = products.product_id
GROUP BY top_id
