-- DuckDB also takes NaN and trailing commas for JSON; the unit tests cover those.
WITH parsed AS (
    SELECT DISTINCT event_id,
           CASE WHEN try(json_type(props)) = 'OBJECT' THEN props END AS document
    FROM shop_events
)
SELECT event_id,
       document IS NOT NULL AS is_object,
       list_sort(list_distinct(json_keys(document))) AS prop_keys,
       CASE WHEN json_type(document, '$.campaign') = 'VARCHAR'
            THEN document ->> '$.campaign' END AS campaign,
       CASE WHEN json_type(document, '$.position') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '$.position' AS BIGINT) END AS list_position,
       CASE WHEN json_type(document, '$.screen.width') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '$.screen.width' AS BIGINT) END AS screen_width,
       CASE WHEN json_type(document, '$.flags') = 'ARRAY'
            THEN json_array_length(document, '$.flags')::INTEGER END AS flag_count
FROM parsed
