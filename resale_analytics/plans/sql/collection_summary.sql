-- Items, pages and runs per brand and category (taxonomy categories included) with brand subtotals.
WITH pages AS (SELECT DISTINCT * FROM catalog_pages),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND json_type(payload, '$.items') = 'ARRAY'),
items AS (SELECT run_id, brand_id, category_id, captured_at, page_seq,
                 unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item,
                 CAST(generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) - 1 AS INTEGER) AS pos
          FROM ok)
, brands AS (SELECT DISTINCT brand_id FROM pages),
cats AS (SELECT b.brand_id, t.category_id FROM brands b, (SELECT DISTINCT category_id FROM catalog_taxonomy
                                                          WHERE category_id IS NOT NULL) t
         UNION SELECT DISTINCT brand_id, category_id FROM pages),
n_items AS (SELECT brand_id, category_id, count(*) AS items FROM items GROUP BY ALL),
n_pages AS (SELECT brand_id, category_id, count(DISTINCT (run_id, page_seq)) FILTER (WHERE status = 200) AS pages,
                   count(DISTINCT run_id) AS runs FROM pages GROUP BY ALL),
detail AS (SELECT c.brand_id, c.category_id, coalesce(i.items, 0) AS items, coalesce(p.pages, 0) AS pages,
                  coalesce(p.runs, 0) AS runs
           FROM cats c LEFT JOIN n_items i USING (brand_id, category_id) LEFT JOIN n_pages p USING (brand_id, category_id))
SELECT brand_id, category_id, CAST(items AS BIGINT) AS items, CAST(pages AS BIGINT) AS pages, CAST(runs AS BIGINT) AS runs,
       items > 0 AS has_data FROM detail
UNION ALL
SELECT d.brand_id, NULL, CAST(sum(items) AS BIGINT), CAST(sum(pages) AS BIGINT),
       (SELECT count(DISTINCT run_id) FROM pages p WHERE p.brand_id = d.brand_id), bool_or(items > 0)
FROM detail d GROUP BY d.brand_id
