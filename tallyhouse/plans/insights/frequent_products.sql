SELECT vendor, product_code, count(*) AS approx_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM invoice_line_items JOIN invoice_summary USING (invoice_id)
WHERE product_code <> ''
GROUP BY vendor, product_code
QUALIFY approx_lines * 1000 >= total_lines
