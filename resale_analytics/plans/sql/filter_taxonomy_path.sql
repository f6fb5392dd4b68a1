-- Taxonomy rows matched to the listings of brand 2171 (link /maison-orsel/) by universe, level 0 and the given lower levels.
WITH pages AS (SELECT DISTINCT * FROM search_pages WHERE brand_id = 2171 AND link = '/maison-orsel/'),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND json_type(payload, '$.items') = 'ARRAY'),
l AS (SELECT run_id, captured_at, universe_id, parent_cat_id, cat_id, sub_cat_id,
             generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) - 1 AS pos FROM ok)
SELECT t.taxonomy_pos, l.run_id, l.captured_at, CAST(l.pos AS INTEGER) AS pos
FROM l JOIN search_taxonomy t ON l.universe_id = t.universe_id AND l.parent_cat_id = t.parent_cat_id
 AND (t.category_id IS NULL OR t.category_id = l.cat_id) AND (t.sub_category_id IS NULL OR t.sub_category_id = l.sub_cat_id)
