WITH entries AS (
    SELECT shopper_id, NULL AS change_id, NULL AS changed_ts, true AS present, country, segment
    FROM shoppers
    UNION
    SELECT shopper_id, change_id, changed_ts, change_type <> 'delete', country, segment
    FROM shopper_changes WHERE change_type IN ('insert', 'update', 'delete')
), turns AS (
    SELECT * FROM entries
    WINDOW log AS (PARTITION BY shopper_id ORDER BY change_id NULLS FIRST)
    QUALIFY present <> lag(present, 1, false) OVER log
         OR present AND (country IS DISTINCT FROM lag(country) OVER log
                         OR segment IS DISTINCT FROM lag(segment) OVER log)
), periods AS (
    SELECT *, lead(changed_ts) OVER (PARTITION BY shopper_id ORDER BY change_id NULLS FIRST)
                  AS valid_to
    FROM turns
)
SELECT shopper_id,
       row_number() OVER (PARTITION BY shopper_id ORDER BY change_id NULLS FIRST) AS version_no,
       country, segment, changed_ts AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE present
