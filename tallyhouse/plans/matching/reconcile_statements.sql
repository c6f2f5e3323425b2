WITH billed AS (
    SELECT vendor, po, count(*) AS documents, sum(total) AS total,
           count(DISTINCT currency) AS currencies
    FROM invoice_summary GROUP BY vendor, po
), confirmed AS (
    SELECT vendor, po, count(*) AS documents, sum(total) AS total FROM oa_summary GROUP BY vendor, po
), stated AS (
    SELECT vendor, po, count(*) AS lines, count(amount) AS amounts, sum(amount) AS total
    FROM (SELECT DISTINCT * FROM statement_lines WHERE po IS NOT NULL)
    GROUP BY vendor, po
)
SELECT vendor, po,
       b.total::DECIMAL(22, 2) AS invoice_total,
       c.total::DECIMAL(22, 2) AS oa_total,
       s.total::DECIMAL(22, 2) AS statement_total,
       coalesce(s.lines, 0) AS statement_count,
       CASE WHEN b.documents IS NULL AND c.documents IS NULL THEN 'statement_only'
            WHEN c.documents IS NULL THEN 'invoice_only'
            WHEN b.documents IS NULL THEN 'oa_only'
            WHEN currencies > 1 THEN 'not_comparable'
            WHEN b.total <> c.total THEN 'total_mismatch'
            WHEN s.lines IS NULL THEN 'not_on_statement'
            WHEN s.amounts < s.lines THEN 'not_comparable'
            WHEN s.total <> b.total THEN 'statement_mismatch'
            ELSE 'match' END AS status
FROM billed b FULL JOIN confirmed c USING (vendor, po) FULL JOIN stated s USING (vendor, po)
