SELECT 'invoice' AS doc_type, invoice_line_id AS line_id, invoice_id AS doc_id, po, line_no, extension
FROM invoice_line_items
WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice_summary)
UNION ALL
SELECT 'oa', oa_line_id, oa_id, po, line_no, extension
FROM oa_line_items
WHERE oa_id NOT IN (SELECT oa_id FROM oa_summary)
