WITH lines AS (
    SELECT DISTINCT *, coalesce(statement_no <> '' AND po <> '' AND amount IS NOT NULL, false) AS usable
    FROM statement_lines
)
SELECT vendor, statement_no,
       max(statement_date) FILTER (usable) AS statement_date,
       count(*) FILTER (usable) AS line_count,
       count(DISTINCT po) FILTER (usable) AS po_count,
       (sum(amount) FILTER (usable))::DECIMAL(22, 2) AS total,
       count(*) FILTER (NOT usable) AS rejected_lines
FROM lines
GROUP BY vendor, statement_no
HAVING bool_or(usable)
