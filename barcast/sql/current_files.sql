-- Live version, version count and listing flag of every delivered path.
WITH ranked AS (
  SELECT path, file_id, landed_at,
         count(*) OVER (PARTITION BY path) AS versions,
         row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
  FROM price_files
)
SELECT path, file_id, landed_at, versions,
       regexp_full_match(path, 'prices/[^/]*\.txt') AS listed
FROM ranked
WHERE rn = 1
