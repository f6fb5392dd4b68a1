-- Catalog listings of brand 7391 in the categories at taxonomy positions below 10.
WITH pages AS (SELECT DISTINCT * FROM catalog_pages),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND json_type(payload, '$.items') = 'ARRAY'),
items AS (SELECT run_id, page_seq, brand_id, category_id,
                 unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item,
                 generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) - 1 AS pos FROM ok)
SELECT run_id, page_seq, CAST(pos AS INTEGER) AS pos, brand_id, category_id,
       TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) AS id
FROM items
WHERE brand_id IN (7391)
  AND category_id IN (SELECT category_id FROM catalog_taxonomy WHERE taxonomy_pos < 10 AND category_id IS NOT NULL)
