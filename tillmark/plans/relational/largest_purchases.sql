SELECT row_number() OVER (ORDER BY total_cents DESC, purchase_id) AS place,
       purchase_id, shopper_id, total_cents
FROM purchases
WHERE total_cents IS NOT NULL
QUALIFY place <= 100
