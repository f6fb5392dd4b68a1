-- Products of every usable sheet page, with the reported total of its batch.
WITH sp AS (SELECT DISTINCT run_id, "offset", status, payload FROM sheet_pages),
ok AS (SELECT run_id, "offset", payload FROM sp WHERE status = 200 AND json_valid(payload)),
b AS (SELECT run_id, "offset",
        CASE WHEN json_type(payload) = 'OBJECT' AND json_extract(payload, '$.results') IS NOT NULL
               THEN CASE WHEN json_type(payload, '$.results') = 'ARRAY' THEN CAST(json_extract(payload, '$.results') AS JSON[]) END
             WHEN json_type(payload) = 'OBJECT' AND json_extract(payload, '$.hits') IS NOT NULL
               THEN CASE WHEN json_type(payload, '$.hits') = 'ARRAY' THEN CAST(json_extract(payload, '$.hits') AS JSON[]) END
             WHEN json_type(payload) = 'OBJECT' THEN [CAST(payload AS JSON)]
             WHEN json_type(payload) = 'ARRAY' THEN CAST(CAST(payload AS JSON) AS JSON[]) END AS batch,
        CASE WHEN json_type(payload) = 'OBJECT' AND json_extract(payload, '$.results') IS NOT NULL
               THEN CASE WHEN json_extract(payload, '$.total') IS NOT NULL THEN TRY_CAST(json_extract_string(payload, '$.total') AS BIGINT)
                         ELSE json_array_length(CASE WHEN json_type(payload, '$.results') = 'ARRAY' THEN json_extract(payload, '$.results') END) END
             WHEN json_type(payload) = 'OBJECT' AND json_extract(payload, '$.hits') IS NOT NULL
               THEN CASE WHEN json_extract(payload, '$.estimatedTotalHits') IS NOT NULL
                         THEN TRY_CAST(json_extract_string(payload, '$.estimatedTotalHits') AS BIGINT)
                         ELSE json_array_length(CASE WHEN json_type(payload, '$.hits') = 'ARRAY' THEN json_extract(payload, '$.hits') END) END
             WHEN json_type(payload) = 'OBJECT' THEN 1
             ELSE json_array_length(payload) END AS total
      FROM ok),
p AS (SELECT run_id, "offset", total, unnest(batch) AS product, generate_subscripts(batch, 1) - 1 AS pos FROM b)
SELECT run_id, "offset", CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(product) <> 'OBJECT' OR json_extract(product, '$.id') IS NULL THEN ''
            WHEN json_type(product, '$.id') = 'NULL' THEN NULL ELSE json_extract_string(product, '$.id') END AS product_id,
       CAST(CASE WHEN json_type(product, '$.choices') = 'ARRAY' THEN json_array_length(product, '$.choices') ELSE 0 END
            AS INTEGER) AS choice_count,
       CAST(total AS BIGINT) AS total
FROM p
