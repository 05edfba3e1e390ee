WITH a AS (
    SELECT shopper_id, product_id
    FROM (SELECT DISTINCT * FROM shop_events) WHERE event_type = 'cart'
), b AS (
    SELECT shopper_id, product_id
    FROM (SELECT DISTINCT * FROM purchase_lines) JOIN purchases USING (purchase_id)
), results AS (
    SELECT 'union' AS operation, * FROM (FROM a UNION FROM b)
    UNION ALL SELECT 'union_all', * FROM (FROM a UNION ALL FROM b)
    UNION ALL SELECT 'intersect', * FROM (FROM a INTERSECT FROM b)
    UNION ALL SELECT 'intersect_all', * FROM (FROM a INTERSECT ALL FROM b)
    UNION ALL SELECT 'except', * FROM (FROM a EXCEPT FROM b)
    UNION ALL SELECT 'except_all', * FROM (FROM a EXCEPT ALL FROM b)
)
SELECT operation, shopper_id, product_id, count(*) AS copies FROM results GROUP BY ALL
