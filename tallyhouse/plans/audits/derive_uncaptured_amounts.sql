SELECT 'invoice' AS doc_type, invoice_id AS doc_id, vendor, invoice_no AS doc_no, freight_terms,
       (total + coalesce(less_prepaid_deposit, 0) - subtotal)::DECIMAL(14, 2) AS added_charges,
       NULL::DECIMAL(22, 2) AS retail_extension_total
FROM invoice_summary
UNION ALL
SELECT 'oa', oa_id, vendor, order_no, freight_terms, (total - subtotal)::DECIMAL(14, 2),
       (SELECT sum(retail_extension)::DECIMAL(22, 2) FROM oa_line_items l WHERE l.oa_id = s.oa_id)
FROM oa_summary s
