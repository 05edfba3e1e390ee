WITH queries AS (
    SELECT DISTINCT event_id,
           regexp_extract_all(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '[^&]+') AS pieces
    FROM shop_events
), listed AS (
    SELECT event_id, generate_subscripts(pieces, 1)::INTEGER AS param_no, unnest(pieces) AS piece
    FROM queries
), decoded AS (
    SELECT event_id, param_no, list_transform(
        [split_part(piece, '=', 1),
         CASE WHEN contains(piece, '=') THEN substr(piece, strpos(piece, '=') + 1) END],
        lambda part: coalesce(
            CASE WHEN regexp_full_match(part, '([^%]|%[0-9A-Fa-f]{2})*')
                 THEN try(url_decode(replace(part, '+', ' '))) END,
            part)) AS parts
    FROM listed
)
SELECT event_id, param_no, parts[1] AS param_name, parts[2] AS param_value FROM decoded
