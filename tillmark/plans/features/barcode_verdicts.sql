WITH compact AS (SELECT product_id, translate(barcode, ' -', '') AS digits FROM products)
SELECT product_id,
       CASE WHEN digits IS NULL THEN NULL
            WHEN NOT regexp_full_match(digits, '[0-9]{13}') THEN 'malformed'
            WHEN list_sum([(ascii(digits[i]) - 48) * (3 - i % 2 * 2)
                           FOR i IN range(1, 14)]) % 10 = 0
            THEN 'valid'
            ELSE 'bad_check_digit' END AS verdict
FROM compact
