WITH billed AS (
    SELECT invoice_line_id, vendor, product_code, order_date, price_list
    FROM invoice_line_items JOIN invoice_summary USING (invoice_id)
), quotes AS (
    SELECT oa_line_id, vendor, product_code, order_date AS quote_date, retail_price AS quoted_price
    FROM oa_line_items JOIN oa_summary USING (oa_id)
    WHERE retail_price IS NOT NULL
)
SELECT billed.*, quote_date, quoted_price, (price_list - quoted_price)::DECIMAL(13, 4) AS difference
FROM billed JOIN quotes USING (vendor, product_code)
WHERE quote_date <= order_date
QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY quote_date DESC, oa_line_id DESC) = 1
    AND price_list <> quoted_price
