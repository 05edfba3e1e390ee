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
), checked AS (
    SELECT *,
           CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
                WHEN raw_line = 'payment_ref,order_ref,paid_at,amount,method,memo' THEN 'header'
                WHEN fields IS NULL THEN 'bad_shape'
                WHEN payment_ref IS NULL OR order_ref IS NULL THEN 'no_ref'
                WHEN paid_ts IS NULL THEN 'bad_time'
                WHEN amount_cents IS NULL THEN 'bad_amount' END AS reason
    FROM typed
), judged AS (
    SELECT *, CASE WHEN reason IS NOT NULL THEN reason
                   WHEN line_id = max(line_id) OVER (PARTITION BY payment_ref, reason) THEN 'loaded'
                   ELSE 'superseded' END AS outcome
    FROM checked
)
SELECT line_id, outcome, payment_ref, order_ref, paid_ts, amount_cents,
       fields[5] AS method, fields[6] AS memo
FROM judged WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT line_id, outcome FROM judged WHERE outcome <> 'loaded'
