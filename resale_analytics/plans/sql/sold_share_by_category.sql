-- Share of search listings marked sold per brand and level-0 category.
WITH pages AS (SELECT DISTINCT * FROM search_pages),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND json_type(payload, '$.items') = 'ARRAY'),
items AS (SELECT brand_id, universe_id, parent_cat_id, unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item
          FROM ok)
SELECT brand_id, universe_id, parent_cat_id, count(*) AS listing_count,
       count(*) FILTER (WHERE json_type(item, '$.sold') = 'BOOLEAN' AND json_extract_string(item, '$.sold') = 'true')
         AS sold_count,
       (count(*) FILTER (WHERE json_type(item, '$.sold') = 'BOOLEAN' AND json_extract_string(item, '$.sold') = 'true'))
         / count(*) AS sold_share
FROM items GROUP BY ALL
