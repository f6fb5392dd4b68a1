-- Sorted distinct category ids of the flat taxonomy with their 1-based rank.
SELECT category_id, CAST(row_number() OVER (ORDER BY category_id) AS INTEGER) AS ord
FROM (SELECT DISTINCT category_id FROM catalog_taxonomy WHERE category_id IS NOT NULL)
