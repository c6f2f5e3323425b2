WITH matched AS (
    SELECT vendor, po, sum(total) AS amount FROM invoice_summary
    GROUP BY vendor, po HAVING count(DISTINCT currency) = 1
    INTERSECT
    SELECT vendor, po, sum(total) FROM oa_summary GROUP BY vendor, po
)
SELECT l.invoice_line_id AS line_ref,
       s.vendor AS supplier_name,
       s.invoice_no AS document_number,
       s.po AS purchase_order,
       s.invoice_date AS document_date,
       s.currency AS currency_code,
       l.product_code AS item_code,
       l.description AS item_text,
       round(l.ship_qty::DECIMAL(18, 3), 2)::DECIMAL(12, 2) AS quantity,
       round(l.net_price::DECIMAL(18, 4), 2)::DECIMAL(12, 2) AS unit_cost,
       l.extension AS line_amount
FROM invoice_line_items l
JOIN invoice_summary s USING (invoice_id)
JOIN matched m ON m.vendor = s.vendor AND m.po = s.po
