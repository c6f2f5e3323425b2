WITH joined AS (
    SELECT 'invoice' AS doc_type, invoice_id AS doc_id, vendor, invoice_no AS doc_no, s.po, total,
           invoice_line_id AS line_id, line_no, extension
    FROM invoice_summary s LEFT JOIN invoice_line_items USING (invoice_id)
    UNION ALL
    SELECT 'oa', oa_id, vendor, order_no, s.po, total, oa_line_id, line_no, extension
    FROM oa_summary s LEFT JOIN oa_line_items USING (oa_id)
)
SELECT doc_type, doc_id, vendor, doc_no, po, total,
       count(line_id) AS line_count,
       count(*) FILTER (line_no BETWEEN 900 AND 904) AS accessory_lines,
       count(*) FILTER (extension = 0) AS zero_lines
FROM joined
GROUP BY ALL
