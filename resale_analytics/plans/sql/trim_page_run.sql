-- Pages each landed run keeps: catalog before its first failed or empty page; sheet before
-- its first failed page and up to its first short page.
WITH cp AS (SELECT DISTINCT run_id, page_seq, status, payload FROM catalog_pages),
cflag AS (SELECT run_id, page_seq,
                 CASE WHEN status = 200 AND json_valid(payload) THEN
                   CASE WHEN json_type(payload) <> 'OBJECT' THEN true
                        WHEN json_type(payload, '$.items') = 'ARRAY' THEN json_array_length(payload, '$.items') = 0
                        ELSE true END
                 ELSE true END AS bad
          FROM cp),
ckept AS (SELECT run_id, page_seq FROM cflag c
          WHERE NOT EXISTS (SELECT 1 FROM cflag b WHERE b.run_id = c.run_id AND b.page_seq <= c.page_seq AND b.bad)),
sp AS (SELECT DISTINCT run_id, "offset", page_limit, status, payload FROM sheet_pages),
sflag AS (SELECT run_id, "offset", page_limit,
                 NOT (status = 200 AND json_valid(payload)) AS failed,
                 CASE WHEN status = 200 AND json_valid(payload) THEN
                   CASE WHEN json_type(payload) = 'OBJECT' AND json_extract(payload, '$.results') IS NOT NULL
                          THEN coalesce(json_array_length(CASE WHEN json_type(payload, '$.results') = 'ARRAY'
                                                               THEN json_extract(payload, '$.results') END), 0)
                        WHEN json_type(payload) = 'OBJECT' AND json_extract(payload, '$.hits') IS NOT NULL
                          THEN coalesce(json_array_length(CASE WHEN json_type(payload, '$.hits') = 'ARRAY'
                                                               THEN json_extract(payload, '$.hits') END), 0)
                        WHEN json_type(payload) = 'OBJECT' THEN 1
                        WHEN json_type(payload) = 'ARRAY' THEN json_array_length(payload)
                        ELSE 0 END END AS batch
          FROM sp),
skept AS (SELECT run_id, "offset" FROM sflag s
          WHERE NOT s.failed
            AND NOT EXISTS (SELECT 1 FROM sflag b WHERE b.run_id = s.run_id AND b."offset" < s."offset"
                            AND (b.failed OR b.batch < b.page_limit)))
SELECT 'catalog' AS feed, run_id, page_seq AS page_ref FROM ckept
UNION ALL SELECT 'sheet', run_id, "offset" FROM skept
