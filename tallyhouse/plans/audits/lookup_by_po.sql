SELECT *
FROM (
    SELECT 'invoice_summary' AS table_name, invoice_id AS row_id, po, invoice_id AS doc_id,
           invoice_no AS label, total AS amount
    FROM invoice_summary
    UNION ALL
    SELECT 'invoice_line_items', invoice_line_id, po, invoice_id, product_code, extension
    FROM invoice_line_items
    UNION ALL
    SELECT 'oa_summary', oa_id, po, oa_id, order_no, total FROM oa_summary
    UNION ALL
    SELECT 'oa_line_items', oa_line_id, po, oa_id, product_code, extension FROM oa_line_items
)
WHERE po IN (SELECT po FROM po_requests)
