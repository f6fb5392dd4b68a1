-- Per run, pages up to and including the first page holding the stored cursor.
WITH pages AS (SELECT DISTINCT * FROM catalog_pages),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND page_seq BETWEEN 1 AND 10),
ids AS (SELECT run_id, page_seq, brand_id, category_id,
               TRY_CAST(json_extract_string(unnest(CAST(json_extract(payload, '$.items') AS JSON[])), '$.id') AS BIGINT) AS id
        FROM ok WHERE json_type(payload, '$.items') = 'ARRAY'),
cur AS (SELECT DISTINCT brand_id, category_id, last_seen_item_id FROM catalog_cursors WHERE last_seen_item_id IS NOT NULL),
hit AS (SELECT i.run_id, min(i.page_seq) AS hit_seq FROM ids i JOIN cur c
          ON i.brand_id = c.brand_id AND i.category_id = c.category_id AND i.id = c.last_seen_item_id GROUP BY i.run_id)
SELECT o.run_id, o.page_seq, o.brand_id, o.category_id, coalesce(o.page_seq = h.hit_seq, false) AS hit
FROM (SELECT DISTINCT run_id, page_seq, brand_id, category_id FROM ok) o LEFT JOIN hit h USING (run_id)
WHERE h.hit_seq IS NULL OR o.page_seq <= h.hit_seq
