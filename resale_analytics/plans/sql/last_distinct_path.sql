-- Per brand, the four-level path whose first appearance is latest.
WITH pages AS (SELECT DISTINCT * FROM search_pages),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND json_type(payload, '$.items') = 'ARRAY'),
items AS (SELECT brand_id, universe_id, parent_cat_id, cat_id, sub_cat_id, captured_at,
                 generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) - 1 AS pos
          FROM ok),
firsts AS (SELECT brand_id, universe_id, parent_cat_id, cat_id, sub_cat_id, min((captured_at, pos)) AS first_seen
           FROM items GROUP BY ALL)
SELECT brand_id, arg_max_null(universe_id, first_seen) AS universe_id, arg_max_null(parent_cat_id, first_seen) AS parent_cat_id,
       arg_max_null(cat_id, first_seen) AS cat_id, arg_max_null(sub_cat_id, first_seen) AS sub_cat_id
FROM firsts GROUP BY brand_id
