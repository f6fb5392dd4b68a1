-- Per brand: newest working file, else newest full or legacy file (ties: greater path).
WITH c AS (
  SELECT brand, path, kind, written_at, CASE WHEN kind = 'working' THEN 2 ELSE 1 END AS tier
  FROM snapshot_files WHERE kind IN ('working', 'full', 'legacy'))
SELECT brand, arg_max(path, (tier, written_at, path)) AS path, arg_max(kind, (tier, written_at, path)) AS kind,
       arg_max(written_at, (tier, written_at, path)) AS written_at
FROM c GROUP BY brand
