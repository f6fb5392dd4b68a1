-- Category name of each listing's page category, the earliest taxonomy position winning.
WITH pages AS (SELECT DISTINCT * FROM catalog_pages),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND json_type(payload, '$.items') = 'ARRAY'),
raw_items AS (SELECT run_id, brand_id, category_id, captured_at, page_seq,
                     unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item,
                     CAST(generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) - 1 AS INTEGER) AS pos
              FROM ok),
items AS (SELECT run_id, brand_id, category_id, captured_at, page_seq, pos,
                 TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) AS id,
                 json_extract_string(item, '$.title') AS title,
                 json_extract_string(item, '$.brand_title') AS brand_title,
                 json_extract_string(item, '$.price.currency_code') AS price_currency,
                 CASE WHEN regexp_full_match(trim(json_extract_string(item, '$.price.amount')),
                                             '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                      THEN CAST(trim(json_extract_string(item, '$.price.amount')) AS DOUBLE) END AS price_amount,
                 CASE WHEN regexp_full_match(trim(json_extract_string(item, '$.favourite_count')),
                                             '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                      THEN CAST(trim(json_extract_string(item, '$.favourite_count')) AS DOUBLE) END AS favourite_d,
                 CASE WHEN regexp_full_match(trim(json_extract_string(item, '$.view_count')),
                                             '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                      THEN CAST(trim(json_extract_string(item, '$.view_count')) AS DOUBLE) END AS view_d,
                 TRY_CAST(json_extract_string(item, '$.user.id') AS BIGINT) AS user_id,
                 CASE WHEN json_type(item, '$.user.business') = 'BOOLEAN'
                      THEN json_extract_string(item, '$.user.business') = 'true' END AS user_business
          FROM raw_items)
, names AS (SELECT category_id, arg_min(category_name, taxonomy_pos) AS category_name FROM catalog_taxonomy
          WHERE category_id IS NOT NULL GROUP BY category_id)
SELECT i.run_id, i.page_seq, i.pos, i.category_id, n.category_name FROM items i LEFT JOIN names n USING (category_id)
