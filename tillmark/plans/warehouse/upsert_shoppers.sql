WITH deciding AS (
    FROM shopper_changes
    WHERE change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY change_id DESC) = 1
)
SELECT shopper_id, email, country, segment, change_id AS last_change_id
FROM deciding WHERE change_type <> 'delete'
UNION ALL
SELECT shopper_id, email, country, segment, NULL FROM shoppers ANTI JOIN deciding USING (shopper_id)
