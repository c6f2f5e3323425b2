WITH joined AS (
    SELECT 'invoice' AS doc_type, invoice_id AS doc_id, vendor, source_file,
           concat_ws(',',
               CASE WHEN account_no IS NULL THEN 'account_no' END,
               CASE WHEN invoice_date IS NULL THEN 'invoice_date' END,
               CASE WHEN order_date IS NULL THEN 'order_date' END,
               CASE WHEN order_no IS NULL THEN 'order_no' END,
               CASE WHEN salesman IS NULL OR salesman = 'salesman' THEN 'salesman' END,
               CASE WHEN subtotal IS NULL THEN 'subtotal' END,
               CASE WHEN terms IS NULL THEN 'terms' END) AS header_gaps,
           invoice_line_id AS line_id, product_code, ship_qty AS quantity, net_price, extension
    FROM invoice_summary LEFT JOIN invoice_line_items USING (invoice_id)
    UNION ALL
    SELECT 'oa', oa_id, vendor, source_file,
           concat_ws(',',
               CASE WHEN account_no IS NULL THEN 'account_no' END,
               CASE WHEN order_date IS NULL THEN 'order_date' END,
               CASE WHEN salesman IS NULL THEN 'salesman' END,
               CASE WHEN ship_date IS NULL THEN 'ship_date' END,
               CASE WHEN subtotal IS NULL THEN 'subtotal' END,
               CASE WHEN terms IS NULL THEN 'terms' END),
           oa_line_id, product_code, qty, net_price, extension
    FROM oa_summary LEFT JOIN oa_line_items USING (oa_id)
)
SELECT doc_type, doc_id, vendor, source_file, header_gaps,
       count(line_id) AS line_count,
       count(line_id) FILTER (product_code IS NULL OR product_code = '' OR quantity IS NULL
                              OR net_price IS NULL OR extension IS NULL) AS incomplete_lines
FROM joined
GROUP BY doc_type, doc_id, vendor, source_file, header_gaps
HAVING header_gaps <> '' OR line_count = 0 OR incomplete_lines > 0
