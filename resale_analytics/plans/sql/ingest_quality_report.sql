-- Daily pages by outcome and records delivered per feed.
WITH c AS (SELECT DISTINCT run_id, captured_at, status, payload FROM catalog_pages),
s AS (SELECT DISTINCT * FROM search_pages),
h AS (SELECT DISTINCT * FROM sheet_pages),
feeds AS (
  SELECT 'catalog' AS feed, run_id, captured_at, status, payload,
         CASE WHEN status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT' THEN
           CASE WHEN json_type(payload, '$.items') = 'ARRAY' THEN json_array_length(payload, '$.items') ELSE 0 END END AS n
  FROM c
  UNION ALL
  SELECT 'search', run_id, captured_at, status, payload,
         CASE WHEN status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT' THEN
           CASE WHEN json_type(payload, '$.items') = 'ARRAY' THEN json_array_length(payload, '$.items') ELSE 0 END END
  FROM s
  UNION ALL
  SELECT 'sheet', run_id, captured_at, status, payload,
         CASE WHEN status = 200 AND json_valid(payload) THEN
           CASE WHEN json_type(payload) = 'OBJECT' AND json_extract(payload, '$.results') IS NOT NULL
                  THEN CASE WHEN json_type(payload, '$.results') = 'ARRAY' THEN json_array_length(payload, '$.results') ELSE 0 END
                WHEN json_type(payload) = 'OBJECT' AND json_extract(payload, '$.hits') IS NOT NULL
                  THEN CASE WHEN json_type(payload, '$.hits') = 'ARRAY' THEN json_array_length(payload, '$.hits') ELSE 0 END
                WHEN json_type(payload) = 'OBJECT' THEN 1
                WHEN json_type(payload) = 'ARRAY' THEN json_array_length(payload)
                ELSE 0 END END
  FROM h),
o AS (SELECT *, CASE WHEN status = 403 THEN 'blocked' WHEN status = 429 THEN 'rate_limited'
                     WHEN status = 401 THEN 'unauthorised' WHEN status <> 200 THEN 'error'
                     WHEN n IS NULL THEN 'malformed' WHEN n = 0 THEN 'empty' ELSE 'ok' END AS outcome FROM feeds)
SELECT feed, CAST(timezone('UTC', captured_at) AS DATE) AS capture_date, count(*) AS pages,
       count(*) FILTER (WHERE outcome = 'ok') AS ok, count(*) FILTER (WHERE outcome = 'empty') AS empty,
       count(*) FILTER (WHERE outcome NOT IN ('ok', 'empty')) AS failed,
       CAST(coalesce(sum(n) FILTER (WHERE outcome = 'ok'), 0) AS BIGINT) AS records,
       (count(*) FILTER (WHERE outcome NOT IN ('ok', 'empty'))) / count(*) AS failed_share
FROM o GROUP BY ALL
