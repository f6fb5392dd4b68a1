-- Sub-category and parent-category names of each distinct search page's taxonomy filter.
WITH d AS (SELECT DISTINCT * FROM search_pages),
subs AS (SELECT sub_category_id, arg_min(sub_category, taxonomy_pos) AS sub_category FROM search_taxonomy
         WHERE sub_category_id IS NOT NULL GROUP BY ALL),
cats AS (SELECT category_id, arg_min(category, taxonomy_pos) AS category FROM search_taxonomy
         WHERE category_id IS NOT NULL GROUP BY ALL)
SELECT d.run_id, d.captured_at, d.cat_id, d.sub_cat_id, s.sub_category, c.category AS parent_category
FROM d LEFT JOIN subs s ON s.sub_category_id = d.sub_cat_id LEFT JOIN cats c ON c.category_id = d.cat_id
