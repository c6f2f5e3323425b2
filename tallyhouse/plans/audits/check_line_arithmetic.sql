WITH lines AS (
    SELECT 'invoice' AS doc_type, invoice_line_id AS line_id, invoice_id AS doc_id,
           ship_qty AS quantity, price_list AS list_price, discount_pct, net_price, extension
    FROM invoice_line_items
    UNION ALL
    SELECT 'oa', oa_line_id, oa_id, qty, retail_price, discount_pct, net_price, extension
    FROM oa_line_items
), computed AS (
    SELECT doc_type, line_id, doc_id, extension,
           round(quantity::DECIMAL(20, 3) * net_price, 2)::DECIMAL(22, 2) AS expected_extension,
           net_price,
           round(list_price::DECIMAL(20, 4) * (100 - discount_pct) * 0.01, 4)::DECIMAL(14, 4)
               AS expected_net_price
    FROM lines
)
SELECT *,
       coalesce(abs(extension - expected_extension) > 0.01, false) AS extension_off,
       coalesce(abs(net_price - expected_net_price) > 0.01, false) AS price_off
FROM computed
WHERE extension_off OR price_off
