WITH joined AS (
    SELECT 'invoice' AS doc_type, invoice_id AS doc_id, vendor, coalesce(subtotal, total) AS stated,
           invoice_line_id AS line_id, extension
    FROM invoice_summary LEFT JOIN invoice_line_items USING (invoice_id)
    UNION ALL
    SELECT 'oa', oa_id, vendor, coalesce(subtotal, total), oa_line_id, extension
    FROM oa_summary LEFT JOIN oa_line_items USING (oa_id)
)
SELECT doc_type, doc_id, vendor, stated,
       count(line_id) AS line_count,
       coalesce(sum(extension), 0)::DECIMAL(22, 2) AS line_total,
       (stated - coalesce(sum(extension), 0))::DECIMAL(22, 2) AS difference,
       CASE WHEN count(line_id) = 0 THEN 'no_lines'
            WHEN count(extension) < count(line_id) THEN 'amount_missing'
            ELSE 'sum_differs' END AS finding
FROM joined
GROUP BY doc_type, doc_id, vendor, stated
HAVING abs(difference) > 0.01
