-- Picture count and first picture of each search listing.
WITH pages AS (SELECT DISTINCT * FROM search_pages),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND json_type(payload, '$.items') = 'ARRAY'),
items AS (SELECT run_id, captured_at, unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item,
                 generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) - 1 AS pos
          FROM ok)
SELECT run_id, captured_at, CAST(pos AS INTEGER) AS pos,
       CAST(CASE WHEN json_type(item, '$.pictures') = 'ARRAY' THEN json_array_length(item, '$.pictures') ELSE 0 END
            AS INTEGER) AS picture_count,
       CASE WHEN json_type(item, '$.pictures') = 'ARRAY' THEN json_extract_string(item, '$.pictures[0]') END
         AS first_picture
FROM items
