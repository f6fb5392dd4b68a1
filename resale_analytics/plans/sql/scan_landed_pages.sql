-- Brand, category, capture stamp and page read back from each landed page's path.
WITH d AS (SELECT DISTINCT run_id, page_seq, file_path, brand_id, category_id, captured_at, page FROM catalog_pages),
p AS (SELECT *, string_split(file_path, '/') AS parts FROM d),
q AS (SELECT run_id, page_seq, file_path, brand_id, category_id, captured_at, page,
             CASE WHEN regexp_full_match(parts[1], '[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS path_brand_id,
             CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END
               AS path_category_id,
             CASE WHEN len(parts) >= 3 AND regexp_full_match(substr(parts[3], 1, 15), '[0-9]{8}_[0-9]{6}')
                  THEN timezone('UTC', try_strptime(substr(parts[3], 1, 15), '%Y%m%d_%H%M%S')) END AS path_stamp,
             CASE WHEN len(parts) >= 3 THEN TRY_CAST(nullif(regexp_extract(parts[3], '_p([0-9]+)\.json$', 1), '') AS INTEGER)
             END AS path_page
      FROM p)
SELECT run_id, page_seq, file_path, path_brand_id, path_category_id, path_stamp, path_page,
       path_brand_id = brand_id AND path_category_id = category_id
       AND path_stamp = date_trunc('second', captured_at) AND path_page = page AS path_agrees
FROM q
