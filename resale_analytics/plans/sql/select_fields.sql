-- Search listings projected onto typed fields; other JSON types give null.
WITH pages AS (SELECT DISTINCT * FROM search_pages),
ok AS (SELECT * FROM pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
       AND json_type(payload, '$.items') = 'ARRAY'),
items AS (SELECT run_id, captured_at, unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item,
                 generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) - 1 AS pos FROM ok)
SELECT run_id, captured_at, CAST(pos AS INTEGER) AS pos,
  CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN json_extract_string(item, '$.name') END AS name,
  CASE WHEN json_type(item, '$.country') = 'VARCHAR' THEN json_extract_string(item, '$.country') END AS country,
  CASE WHEN json_type(item, '$.link') = 'VARCHAR' THEN json_extract_string(item, '$.link') END AS link,
  CASE WHEN json_type(item, '$.sold') = 'BOOLEAN' THEN json_extract_string(item, '$.sold') = 'true' END AS sold,
  CASE WHEN json_type(item, '$.editorPicks') = 'BOOLEAN' THEN json_extract_string(item, '$.editorPicks') = 'true' END
    AS editor_picks,
  CASE WHEN json_type(item, '$.shouldBeGone') = 'BOOLEAN' THEN json_extract_string(item, '$.shouldBeGone') = 'true' END
    AS should_be_gone,
  CASE WHEN json_type(item, '$.directShipping') = 'BOOLEAN' THEN json_extract_string(item, '$.directShipping') = 'true' END
    AS direct_shipping,
  CASE WHEN json_type(item, '$.stock') = 'BOOLEAN' THEN json_extract_string(item, '$.stock') = 'true' END AS stock,
  CASE WHEN json_type(item, '$.likes') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(item, '$.likes') AS BIGINT) END AS likes,
  CASE WHEN json_type(item, '$.universeId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(item, '$.universeId') AS BIGINT) END
    AS universe_id,
  CASE WHEN json_type(item, '$.createdAt') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(item, '$.createdAt') AS BIGINT) END
    AS created_at,
  CASE WHEN json_type(item, '$.price.cents') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(item, '$.price.cents') AS BIGINT) END
    AS price_cents,
  CASE WHEN json_type(item, '$.brand.name') = 'VARCHAR' THEN json_extract_string(item, '$.brand.name') END AS brand_name,
  CASE WHEN json_type(item, '$.condition.description') = 'VARCHAR' THEN json_extract_string(item, '$.condition.description') END
    AS condition
FROM items
