SELECT vendor, currency, product_code,
       row_number() OVER (PARTITION BY vendor, currency ORDER BY sum(extension) DESC, product_code)
           ::INT AS spend_rank,
       sum(extension)::DECIMAL(22, 2) AS spend,
       coalesce(sum(ship_qty), 0)::DECIMAL(22, 3) AS shipped_qty,
       count(DISTINCT invoice_id) AS invoices
FROM invoice_line_items JOIN invoice_summary USING (invoice_id)
WHERE extension IS NOT NULL AND product_code <> ''
GROUP BY vendor, currency, product_code
QUALIFY spend_rank <= 10
