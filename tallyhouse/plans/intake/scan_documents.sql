WITH listed AS (
    SELECT file_path,
           upper(parts[2]) AS vendor,
           CASE parts[3] WHEN 'invoices' THEN 'invoice' ELSE 'oa' END AS doc_type,
           parts[4] AS source_file,
           octet_length(content) AS size_bytes
    FROM (SELECT *, string_split(file_path, '/') AS parts FROM drop_files)
    WHERE len(parts) = 4 AND parts[1] = 'data' AND parts[2] <> ''
      AND parts[3] IN ('invoices', 'oas') AND lower(parts[4]) LIKE '%.pdf'
)
SELECT *,
       row_number() OVER (PARTITION BY vendor, doc_type ORDER BY source_file, file_path) AS run_order
FROM listed
