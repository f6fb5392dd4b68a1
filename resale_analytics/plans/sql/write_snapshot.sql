-- Items of each brand's most recently started search run.
WITH pages AS (SELECT DISTINCT * FROM search_pages),
starts AS (SELECT run_id, brand_id, min(captured_at) AS started_at FROM pages GROUP BY ALL),
chosen AS (SELECT brand_id, arg_max(run_id, (started_at, run_id)) AS run_id FROM starts GROUP BY brand_id),
ok AS (SELECT p.* FROM pages p JOIN chosen c USING (brand_id, run_id)
       WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.items') = 'ARRAY'),
items AS (SELECT brand_id, run_id, captured_at, unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item,
                 generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) - 1 AS pos FROM ok)
SELECT brand_id, run_id, captured_at, CAST(pos AS INTEGER) AS pos, json_extract_string(item, '$.id') AS item_id FROM items
