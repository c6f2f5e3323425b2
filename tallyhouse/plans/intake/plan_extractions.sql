WITH listed AS (
    SELECT file_path, sha256(content) AS content_sha256
    FROM (SELECT *, string_split(file_path, '/') AS parts FROM drop_files)
    WHERE len(parts) = 4 AND parts[1] = 'data' AND parts[2] <> ''
      AND parts[3] IN ('invoices', 'oas') AND lower(parts[4]) LIKE '%.pdf'
), sourced AS (
    SELECT *,
           min(file_path) OVER (PARTITION BY content_sha256) AS first_path,
           (SELECT min(parse_id) FROM parsed_files p
            WHERE p.content_sha256 = listed.content_sha256
              AND parser_error IS NULL AND payload IS NOT NULL) AS reuse_parse_id
    FROM listed
)
SELECT file_path,
       content_sha256,
       CASE WHEN reuse_parse_id IS NOT NULL THEN 'reuse'
            WHEN file_path = first_path THEN 'extract'
            ELSE 'copy' END AS action,
       reuse_parse_id,
       CASE WHEN reuse_parse_id IS NULL AND file_path <> first_path THEN first_path END AS copy_of
FROM sourced
