SELECT shopper_id, change_id AS last_change_id, changed_ts, change_type = 'delete' AS is_deleted,
       CASE WHEN NOT is_deleted THEN email END AS email,
       CASE WHEN NOT is_deleted THEN country END AS country,
       CASE WHEN NOT is_deleted THEN segment END AS segment
FROM shopper_changes
WHERE change_type IN ('insert', 'update', 'delete')
QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY change_id DESC) = 1
