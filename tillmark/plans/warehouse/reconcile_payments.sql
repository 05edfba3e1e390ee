WITH split AS (
    SELECT line_id, raw_line,
           CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\r\n]*),){6}')
                THEN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           END AS written,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN written] AS fields
    FROM payment_feed
), typed AS (
    SELECT *, fields[1] AS payment_ref, fields[2] AS order_ref,
           CASE WHEN strftime(try_cast(fields[3] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = fields[3]
                 AND length(fields[3]) = 19 AND fields[3] >= '0001'
                THEN fields[3]::TIMESTAMP END AS paid_ts,
           CASE WHEN regexp_full_match(fields[4], '-?[0-9]{1,12}[.][0-9]{2}')
                THEN (fields[4]::DECIMAL(14, 2) * 100)::BIGINT END AS amount_cents
    FROM split
), latest AS (
    FROM typed
    WHERE payment_ref IS NOT NULL AND order_ref IS NOT NULL
      AND paid_ts IS NOT NULL AND amount_cents IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY payment_ref)
), paid AS (
    SELECT order_ref, count(*) AS payments, sum(amount_cents)::BIGINT AS cents
    FROM latest GROUP BY ALL
), owed AS (
    SELECT order_ref, min(purchase_id) AS purchase_id,
           if(bool_or(due IS NULL), NULL, sum(due))::BIGINT AS due_cents
    FROM (SELECT *, if(status = 'cancelled', 0, total_cents) AS due FROM purchases) GROUP BY ALL
)
SELECT order_ref,
       coalesce(payments, 0) AS payment_count,
       coalesce(cents, 0) AS paid_cents,
       due_cents,
       CASE WHEN purchase_id IS NULL THEN 'unknown_order'
            WHEN due_cents IS NULL THEN 'unknown_total'
            WHEN paid_cents = due_cents THEN 'settled'
            WHEN payment_count = 0 THEN 'unpaid'
            WHEN paid_cents < due_cents THEN 'underpaid'
            ELSE 'overpaid' END AS outcome
FROM paid FULL JOIN owed USING (order_ref)
