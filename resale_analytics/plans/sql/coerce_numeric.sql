-- The eight numeric listing fields coerced from text.
WITH pages AS (SELECT DISTINCT * FROM catalog_pages),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND json_type(payload, '$.items') = 'ARRAY'),
items AS (SELECT run_id, brand_id, category_id, captured_at, page_seq,
                 unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item,
                 CAST(generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) - 1 AS INTEGER) AS pos
          FROM ok)
, t AS (SELECT run_id, page_seq, pos,
            json_extract_string(item, '$.price.amount') AS a1, json_extract_string(item, '$.service_fee.amount') AS a2,
            json_extract_string(item, '$.total_item_price.amount') AS a3, json_extract_string(item, '$.favourite_count') AS c1,
            json_extract_string(item, '$.view_count') AS c2, json_extract_string(item, '$.photo.width') AS c3,
            json_extract_string(item, '$.photo.height') AS c4, json_extract_string(item, '$.search_tracking_params.score') AS a4
     FROM items),
d AS (SELECT run_id, page_seq, pos,
        list_transform([a1, a2, a3, c1, c2, c3, c4, a4], lambda x: CASE WHEN regexp_full_match(trim(x),
          '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(x) AS DOUBLE) END) AS v FROM t)
SELECT run_id, page_seq, pos, v[1] AS price_amount, v[2] AS service_fee_amount, v[3] AS total_item_price_amount,
       CASE WHEN v[4] = floor(v[4]) THEN CAST(v[4] AS BIGINT) END AS favourite_count,
       CASE WHEN v[5] = floor(v[5]) THEN CAST(v[5] AS BIGINT) END AS view_count,
       CASE WHEN v[6] = floor(v[6]) THEN CAST(v[6] AS BIGINT) END AS photo_width,
       CASE WHEN v[7] = floor(v[7]) THEN CAST(v[7] AS BIGINT) END AS photo_height,
       v[8] AS search_score
FROM d
