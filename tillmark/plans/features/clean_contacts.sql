WITH split AS (
    SELECT shopper_id,
           coalesce(regexp_extract_all(full_name, '[^ \t\r\n\x{A0}]+'), []) AS words,
           regexp_extract_all(email, '[^ \t\r\n\x{A0}]+') AS pieces,
           string_split(translate(pieces[1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz'), '@') AS halves,
           string_split(halves[2], '.') AS labels,
           len(pieces) = 1 AND len(halves) = 2 AND halves[1] <> ''
               AND len(labels) >= 2 AND NOT list_contains(labels, '') AS is_address
    FROM shoppers
)
SELECT shopper_id,
       nullif(array_to_string(words, ' '), '') AS clean_name,
       len(words)::INTEGER AS name_words,
       coalesce(length(clean_name), 0)::INTEGER AS name_length,
       CASE WHEN is_address THEN array_to_string(halves, '@') END AS clean_email,
       CASE WHEN is_address THEN halves[2] END AS email_domain
FROM split
