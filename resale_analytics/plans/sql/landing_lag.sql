-- Landing delay per feed over distinct landed rows.
WITH d AS (
  SELECT 'catalog' AS feed, captured_at, landed_at FROM (SELECT DISTINCT * FROM catalog_pages)
  UNION ALL SELECT 'search', captured_at, landed_at FROM (SELECT DISTINCT * FROM search_pages)
  UNION ALL SELECT 'sheet', captured_at, landed_at FROM (SELECT DISTINCT * FROM sheet_pages)),
l AS (SELECT feed, (epoch_us(landed_at) - epoch_us(captured_at)) / 1e6 AS lag FROM d)
SELECT feed, count(*) AS pages, count(*) FILTER (WHERE lag > 86400) AS late_pages, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag < 0) AS negative_lag_pages
FROM l GROUP BY feed
