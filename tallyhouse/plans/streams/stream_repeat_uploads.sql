SELECT content_sha256,
       count(DISTINCT parse_id) AS paid_calls,
       count(DISTINCT source_file) AS file_names,
       first(parse_id ORDER BY parsed_at, parse_id) AS first_parse_id,
       min(parsed_at) AS first_parsed_at,
       max(parsed_at) AS last_parsed_at
FROM parsed_files
WHERE parser_error IS NULL AND payload IS NOT NULL
GROUP BY content_sha256
HAVING paid_calls >= 2
