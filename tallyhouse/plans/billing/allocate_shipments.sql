WITH shipped AS (
    SELECT invoice_line_id, vendor, s.po, product_code, net_price, ship_qty AS quantity,
           sum(ship_qty) OVER (PARTITION BY vendor, s.po, product_code
                               ORDER BY invoice_date NULLS LAST, invoice_line_id) AS upto
    FROM invoice_line_items JOIN invoice_summary s USING (invoice_id)
    WHERE product_code IS NOT NULL AND ship_qty > 0
), promised AS (
    SELECT oa_line_id, vendor, s.po, product_code, net_price, qty AS quantity,
           sum(qty) OVER (PARTITION BY vendor, s.po, product_code
                          ORDER BY order_date NULLS LAST, oa_line_id) AS upto
    FROM oa_line_items JOIN oa_summary s USING (oa_id)
    WHERE product_code IS NOT NULL AND qty > 0
), covered AS (
    SELECT invoice_line_id, oa_line_id, vendor, po, product_code,
           (least(s.upto, p.upto) - greatest(s.upto - s.quantity, p.upto - p.quantity))
               ::DECIMAL(22, 3) AS allocated,
           s.net_price - p.net_price AS markup
    FROM shipped s JOIN promised p USING (vendor, po, product_code)
    WHERE allocated > 0
)
SELECT invoice_line_id, oa_line_id, vendor, po, product_code,
       allocated::DECIMAL(12, 3) AS allocated_qty,
       round(allocated * markup, 2)::DECIMAL(22, 2) AS price_variance
FROM covered
UNION ALL
SELECT invoice_line_id, NULL, s.vendor, s.po, s.product_code,
       (quantity - coalesce(sum(allocated), 0))::DECIMAL(12, 3), NULL
FROM shipped s LEFT JOIN covered USING (invoice_line_id)
GROUP BY invoice_line_id, s.vendor, s.po, s.product_code, quantity
HAVING quantity > coalesce(sum(allocated), 0)
