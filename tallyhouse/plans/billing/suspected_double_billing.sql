SELECT invoice_id, vendor, po, invoice_no, total,
       lag(invoice_id) OVER bills AS previous_invoice_id,
       (invoice_date - lag(invoice_date) OVER bills)::INT AS days_apart,
       coalesce(order_no = lag(order_no) OVER bills, false) AS same_order
FROM invoice_summary
WHERE total > 0 AND invoice_date IS NOT NULL
WINDOW bills AS (PARTITION BY vendor, po, currency, total ORDER BY invoice_date, invoice_id)
QUALIFY days_apart <= 30
