WITH listed AS (
    SELECT product_id, generate_subscripts(tags, 1)::INTEGER AS tag_no, unnest(tags) AS tag
    FROM products
)
SELECT *, row_number() OVER (PARTITION BY product_id, tag ORDER BY tag_no) > 1 AS is_repeat
FROM listed
UNION ALL
SELECT product_id, 0, NULL, false FROM products WHERE coalesce(len(tags), 0) = 0
