WITH priced AS (
    SELECT invoice_line_id, vendor, currency, product_code, net_price
    FROM invoice_line_items JOIN invoice_summary USING (invoice_id)
    WHERE net_price > 0 AND product_code <> ''
), medians AS (
    SELECT vendor, currency, product_code, count(*) AS group_lines,
           list_sort(list(net_price))[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY vendor, currency, product_code
)
SELECT priced.*, median_price, group_lines,
       CASE WHEN net_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (vendor, currency, product_code)
WHERE group_lines >= 5 AND abs(net_price - median_price) > 0.15 * median_price
