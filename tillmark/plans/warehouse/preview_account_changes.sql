WITH deciding AS (
    FROM shopper_changes
    WHERE change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY change_id DESC) = 1
), compared AS (
    SELECT c.shopper_id,
           list_filter([CASE WHEN c.email IS DISTINCT FROM s.email THEN 'email' END,
                        CASE WHEN c.country IS DISTINCT FROM s.country THEN 'country' END,
                        CASE WHEN c.segment IS DISTINCT FROM s.segment THEN 'segment' END],
                       lambda name: name IS NOT NULL) AS differing,
           CASE WHEN s.shopper_id IS NULL THEN CASE WHEN change_type <> 'delete' THEN 'added' END
                WHEN change_type = 'delete' THEN 'removed'
                WHEN len(differing) > 0 THEN 'changed' END AS difference
    FROM deciding c LEFT JOIN shoppers s ON c.shopper_id = s.shopper_id
)
SELECT shopper_id, difference,
       CASE WHEN difference = 'changed' THEN differing END AS changed_columns
FROM compared
WHERE difference IS NOT NULL
