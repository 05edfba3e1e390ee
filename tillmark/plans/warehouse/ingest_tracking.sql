-- DuckDB also takes NaN and trailing commas for JSON; the unit tests cover those.
WITH parsed AS (
    SELECT DISTINCT message_id,
           CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS document
    FROM tracking_feed
), checked AS (
    SELECT message_id, document ->> '$.order_ref' AS order_ref,
           json_extract(document, '$.scans[*]') AS scans,
           CASE WHEN document IS NULL THEN 'bad_json'
                WHEN json_type(document, '$.order_ref') IS DISTINCT FROM 'VARCHAR' OR order_ref = ''
                THEN 'no_order'
                WHEN coalesce(json_array_length(document, '$.scans'), 0) = 0 THEN 'no_scans'
           END AS rejection
    FROM parsed
), listed AS (
    SELECT message_id, order_ref, generate_subscripts(scans, 1)::INTEGER AS scan_no,
           unnest(scans) AS scan
    FROM checked WHERE rejection IS NULL
), timed AS (
    SELECT *, regexp_replace(scan ->> '$.at', 'Z$', '+00:00') AS written,
           try_strptime(written[:19], '%Y-%m-%dT%H:%M:%S') AS local_ts,
           CASE WHEN regexp_full_match(written, '[0-9]{4}.{15}[+-][0-9]{2}:[0-5][0-9]')
                 AND strftime(local_ts, '%Y-%m-%dT%H:%M:%S') = written[:19]
                 AND written >= '0001' AND written[21:] <= '18:00'
                THEN local_ts - to_minutes((written[21:22]::INTEGER * 60 + written[24:]::INTEGER)
                                           * CASE written[20] WHEN '-' THEN -1 ELSE 1 END)
           END AS scanned_ts
    FROM listed
)
SELECT message_id, scan_no,
       CASE WHEN scanned_ts IS NULL THEN 'bad_time' ELSE 'loaded' END AS outcome, order_ref,
       CASE WHEN json_type(scan, '$.status') = 'VARCHAR'
            THEN scan ->> '$.status' END AS scan_status,
       scanned_ts
FROM timed
UNION ALL
SELECT message_id, 0, rejection, NULL, NULL, NULL FROM checked WHERE rejection IS NOT NULL
