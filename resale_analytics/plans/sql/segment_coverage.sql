-- Reported hits and page needs per search request segment.
WITH pages AS (SELECT DISTINCT * FROM search_pages),
first_pages AS (
  SELECT run_id, universe_id, parent_cat_id, cat_id, sub_cat_id,
         arg_min_null(TRY_CAST(json_extract(payload, '$.facets.fields.brand[0].count') AS BIGINT), (captured_at, landed_at))
           AS item_count
  FROM pages
  WHERE page = 0 AND status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  GROUP BY ALL),
landed AS (SELECT run_id, universe_id, parent_cat_id, cat_id, sub_cat_id, count(DISTINCT page) AS landed_pages
           FROM pages WHERE status = 200 GROUP BY ALL)
SELECT f.run_id, f.universe_id, f.parent_cat_id, f.cat_id, f.sub_cat_id, f.item_count,
       CAST(ceil(f.item_count / 60) AS BIGINT) AS pages,
       CAST(least(ceil(f.item_count / 60), 19) AS BIGINT) AS pages_capped,
       ceil(f.item_count / 60) >= 16 AS needs_split,
       coalesce(l.landed_pages, 0) AS landed_pages
FROM first_pages f LEFT JOIN landed l
  ON f.run_id = l.run_id AND f.universe_id IS NOT DISTINCT FROM l.universe_id
 AND f.parent_cat_id IS NOT DISTINCT FROM l.parent_cat_id AND f.cat_id IS NOT DISTINCT FROM l.cat_id
 AND f.sub_cat_id IS NOT DISTINCT FROM l.sub_cat_id
