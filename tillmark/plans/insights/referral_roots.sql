WITH RECURSIVE tree(shopper_id, root_id, depth) AS (
    SELECT shopper_id, shopper_id, 0::BIGINT
    FROM shoppers s
    WHERE NOT EXISTS (FROM shoppers inviter WHERE inviter.shopper_id = s.referred_by)
    UNION ALL
    SELECT s.shopper_id, root_id, depth + 1
    FROM tree JOIN shoppers s ON referred_by = tree.shopper_id
)
SELECT shopper_id, root_id, depth, tree_size, root_id IS NULL AS reaches_loop
FROM shoppers
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS tree_size FROM tree) USING (shopper_id)
