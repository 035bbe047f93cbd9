SELECT kind, sheet_url,
       (row_number() OVER (PARTITION BY kind ORDER BY min(entry_no)))::INTEGER AS sheet_no
FROM sheet_manifest
WHERE sheet_url IS NOT NULL
GROUP BY kind, sheet_url
