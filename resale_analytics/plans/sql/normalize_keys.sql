-- Integer listing keys and brand keys of search listings; unusable ids drop.
WITH pages AS (SELECT DISTINCT * FROM search_pages),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND json_type(payload, '$.items') = 'ARRAY'),
items AS (SELECT run_id, captured_at, link, unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item,
                 generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) - 1 AS pos FROM ok),
k AS (SELECT run_id, captured_at, CAST(pos AS INTEGER) AS pos, link, json_type(item, '$.id') AS t,
             trim(json_extract_string(item, '$.id')) AS s FROM items)
SELECT run_id, captured_at, pos,
       CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN CAST(s AS BIGINT)
            WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT)
            ELSE CAST(trunc(TRY_CAST(s AS DOUBLE)) AS BIGINT) END AS item_key,
       regexp_replace(link, '^/+|/+$', '', 'g') AS brand_key
FROM k
WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
  AND (t IN ('BIGINT', 'UBIGINT') OR regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
       OR regexp_full_match(s, '[+-]?[0-9]+[eE][+-]?[0-9]+'))
