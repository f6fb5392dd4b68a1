-- Euro price statistics of priced search listings per brand and level-0 category.
WITH pages AS (SELECT DISTINCT * FROM search_pages),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND json_type(payload, '$.items') = 'ARRAY'),
items AS (SELECT brand_id, universe_id, parent_cat_id, unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item
          FROM ok),
priced AS (SELECT *, CAST(json_extract(item, '$.price.cents') AS DOUBLE) / 100 AS p FROM items
           WHERE json_type(item, '$.price.cents') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))
SELECT brand_id, universe_id, parent_cat_id, count(*) AS listing_count, min(p) AS min_price_eur,
       max(p) AS max_price_eur, avg(p) AS avg_price_eur
FROM priced GROUP BY ALL
