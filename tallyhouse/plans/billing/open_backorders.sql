WITH mentions AS (
    SELECT vendor, order_no, product_code, s.po, invoice_id, invoice_date, bo_qty,
           sum(coalesce(ship_qty, 0)) OVER (PARTITION BY vendor, order_no, product_code) AS shipped
    FROM invoice_line_items JOIN invoice_summary s USING (invoice_id)
    WHERE order_no IS NOT NULL AND product_code IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY vendor, order_no, product_code
                         ORDER BY invoice_date DESC NULLS LAST, invoice_id DESC) = 1
)
SELECT vendor, order_no, product_code, po,
       invoice_id AS last_invoice_id,
       invoice_date AS last_invoice_date,
       sum(bo_qty)::DECIMAL(22, 3) AS backordered_qty,
       shipped::DECIMAL(22, 3) AS shipped_qty
FROM mentions
GROUP BY vendor, order_no, product_code, po, invoice_id, invoice_date, shipped
HAVING sum(bo_qty) > 0
