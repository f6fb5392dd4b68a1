-- Rows, distinct rows and repeats per feed and UTC landing date.
WITH c AS (
  SELECT 'catalog' AS feed, landed_at, count(*) AS n FROM catalog_pages
    GROUP BY file_path, run_id, brand_id, category_id, captured_at, landed_at, page_seq, page, status, payload
  UNION ALL SELECT 'search', landed_at, count(*) FROM search_pages
    GROUP BY run_id, brand_id, link, universe_id, parent_cat_id, cat_id, sub_cat_id, page, captured_at, landed_at,
             status, payload
  UNION ALL SELECT 'sheet', landed_at, count(*) FROM sheet_pages
    GROUP BY run_id, brand_name, "offset", page_limit, captured_at, landed_at, status, payload)
SELECT feed, CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, CAST(sum(n) AS BIGINT) AS landed,
       count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM c GROUP BY ALL
