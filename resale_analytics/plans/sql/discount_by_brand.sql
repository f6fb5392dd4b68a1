-- Discount frequency and mean depth of search listings per brand.
WITH pages AS (SELECT DISTINCT * FROM search_pages),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND json_type(payload, '$.items') = 'ARRAY'),
items AS (SELECT brand_id, unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item FROM ok),
d AS (SELECT brand_id,
             CASE WHEN json_type(item, '$.discount.percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                   AND CAST(json_extract(item, '$.discount.percentage') AS DOUBLE) > 0
                  THEN CAST(json_extract(item, '$.discount.percentage') AS DOUBLE) END AS pct
      FROM items)
SELECT brand_id, count(*) AS listing_count, count(pct) AS discounted_count, avg(pct) AS avg_discount_pct
FROM d GROUP BY brand_id
