SELECT content_sha256, vendor, doc_type, source_file,
       count(*) OVER content AS attempts,
       min(parsed_at) OVER content AS first_tried_at,
       parsed_at AS last_tried_at,
       parser_error AS last_error
FROM (SELECT DISTINCT * FROM parsed_files)
WHERE content_sha256 NOT IN (
    SELECT content_sha256 FROM parsed_files WHERE parser_error IS NULL AND payload IS NOT NULL
)
WINDOW content AS (PARTITION BY content_sha256)
QUALIFY row_number() OVER (PARTITION BY content_sha256 ORDER BY parsed_at DESC, parse_id DESC) = 1
