WITH calendar AS (
    SELECT max(valid_from)::DATE - unnest(range(28))::INTEGER AS price_date FROM price_history
)
SELECT product_id, price_date, price_id, price_cents
FROM calendar JOIN price_history ON valid_from::DATE <= price_date
QUALIFY row_number() OVER (
    PARTITION BY product_id, price_date ORDER BY valid_from DESC, price_id DESC) = 1
