-- Registry brand id and domain of each sheet run's brand, matched on the lower-cased name.
SELECT r.run_id, r.brand_name, b.brand_id, b.domain
FROM (SELECT DISTINCT run_id, brand_name FROM sheet_pages) r
LEFT JOIN brand_registry b ON b.brand_name = lower(r.brand_name)
