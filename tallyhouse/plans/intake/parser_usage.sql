WITH calls AS (
    SELECT DISTINCT *, parser_error IS NULL AND payload IS NOT NULL AS answered FROM parsed_files
), marked AS (
    SELECT *, bool_or(answered) OVER (
        PARTITION BY content_sha256 ORDER BY parsed_at, parse_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS answered_before
    FROM calls
)
SELECT vendor,
       date_trunc('month', make_timestamp(epoch_us(parsed_at)))::DATE AS month_start,
       count(*) AS calls,
       count(*) FILTER (NOT answered) AS failed_calls,
       count(*) FILTER (answered_before) AS repeat_calls,
       coalesce(sum(wait_seconds), 0)::BIGINT AS wait_seconds
FROM marked
GROUP BY 1, 2
