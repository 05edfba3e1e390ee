SELECT purchase_id, channel,
       row_number() OVER by_row AS row_no,
       rank() OVER by_total AS total_rank,
       dense_rank() OVER by_total AS total_dense_rank,
       (ntile(10) OVER by_row)::INTEGER AS decile
FROM purchases
WINDOW by_total AS (PARTITION BY channel ORDER BY total_cents DESC NULLS LAST),
       by_row AS (PARTITION BY channel ORDER BY total_cents DESC NULLS LAST, purchase_id)
