WITH billed AS (
    SELECT vendor, po, count(*) AS documents, sum(total) AS total,
           count(DISTINCT currency) AS currencies
    FROM invoice_summary GROUP BY vendor, po
), confirmed AS (
    SELECT vendor, po, count(*) AS documents, sum(total) AS total FROM oa_summary GROUP BY vendor, po
)
SELECT vendor, po,
       coalesce(b.documents, 0) AS invoice_count,
       coalesce(c.documents, 0) AS oa_count,
       b.total::DECIMAL(22, 2) AS invoice_total,
       c.total::DECIMAL(22, 2) AS oa_total,
       (b.total - c.total)::DECIMAL(22, 2) AS difference,
       CASE WHEN c.documents IS NULL THEN 'invoice_only'
            WHEN b.documents IS NULL THEN 'oa_only'
            WHEN currencies > 1 THEN 'not_comparable'
            WHEN b.total = c.total THEN 'match'
            ELSE 'total_mismatch' END AS status
FROM billed b FULL JOIN confirmed c USING (vendor, po)
