WITH matched AS (
    SELECT total_cents,
           coalesce(change_type <> 'delete', s.shopper_id IS NOT NULL) AS had_account,
           CASE WHEN change_type IS NULL THEN s.segment
                WHEN change_type <> 'delete' THEN c.segment END AS segment
    FROM purchases p
    LEFT JOIN shoppers s ON s.shopper_id = p.shopper_id
    LEFT JOIN (FROM shopper_changes WHERE change_type IN ('insert', 'update', 'delete')) c
      ON c.shopper_id = p.shopper_id AND changed_ts <= placed_ts
    WHERE status IS DISTINCT FROM 'cancelled'
    QUALIFY row_number() OVER (
        PARTITION BY purchase_id ORDER BY changed_ts DESC, change_id DESC) = 1
)
SELECT had_account, segment, count(*) AS purchase_count,
       coalesce(sum(total_cents), 0)::BIGINT AS total_cents
FROM matched
GROUP BY had_account, segment
