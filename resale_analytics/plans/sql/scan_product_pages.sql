-- One page per URL: the latest fetch's html and time, and the number of fetches.
SELECT url, arg_max_null(html, fetched_at) AS html, max(fetched_at) AS fetched_at, count(*) AS fetch_count
FROM product_pages GROUP BY url
