-- Listing counts per brand, facet and value.
WITH pages AS (SELECT DISTINCT * FROM search_pages),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND json_type(payload, '$.items') = 'ARRAY'),
items AS (SELECT brand_id, unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item FROM ok),
keyed AS (SELECT row_number() OVER () AS lid, * FROM items),
scalar AS (
  SELECT brand_id, lid, f.facet, f.value FROM keyed,
  LATERAL (SELECT * FROM (VALUES
    ('brand', json_extract_string(item, '$.brand.name')), ('country', json_extract_string(item, '$.country')),
    ('condition', json_extract_string(item, '$.condition.description')), ('size', json_extract_string(item, '$.size.size')),
    ('universe', json_extract_string(item, '$.universeId')), ('sold', json_extract_string(item, '$.sold')),
    ('discount', json_extract_string(item, '$.discount.percentage'))) v(facet, value)) f),
colors AS (
  SELECT DISTINCT brand_id, lid, 'color' AS facet,
         CASE WHEN json_type(c) = 'VARCHAR' THEN json_extract_string(c, '$')
              WHEN json_type(c, '$.name') = 'VARCHAR' THEN json_extract_string(c, '$.name') END AS value
  FROM (SELECT brand_id, lid, unnest(CAST(json_extract(item, '$.colors.all') AS JSON[])) AS c FROM keyed
        WHERE json_type(item, '$.colors.all') = 'ARRAY'))
SELECT brand_id, facet, value, count(*) AS listing_count
FROM (SELECT * FROM scalar UNION ALL SELECT * FROM colors) WHERE value IS NOT NULL GROUP BY ALL
