WITH erased AS (
    SELECT shopper_id FROM shopper_changes
    WHERE change_type IN ('insert', 'update', 'delete')
    GROUP BY shopper_id HAVING arg_max(change_type, change_id) = 'delete'
), mentions (table_name, row_id, action, erased_id) AS (
    SELECT 'shoppers', shopper_id, 'removed', shopper_id FROM shoppers
    UNION ALL SELECT 'shoppers', shopper_id, 'redacted', referred_by
              FROM shoppers ANTI JOIN erased USING (shopper_id)
    UNION ALL SELECT 'shopper_changes', change_id, 'removed', shopper_id FROM shopper_changes
    UNION ALL SELECT 'shop_events', event_id, 'removed', shopper_id FROM shop_events
    UNION ALL SELECT 'purchases', purchase_id, 'redacted', shopper_id FROM purchases
)
SELECT *, count(*) AS row_count FROM mentions WHERE erased_id IN (FROM erased) GROUP BY ALL
