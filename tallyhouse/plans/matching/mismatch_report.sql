WITH billed AS (
    SELECT vendor, po, count(*) AS documents, sum(total) AS total,
           count(DISTINCT currency) AS currencies
    FROM invoice_summary GROUP BY vendor, po
), confirmed AS (
    SELECT vendor, po, count(*) AS documents, sum(total) AS total FROM oa_summary GROUP BY vendor, po
), stated AS (
    SELECT vendor, po, count(*) AS lines, count(amount) AS amounts, sum(amount) AS total
    FROM (SELECT DISTINCT * FROM statement_lines WHERE po IS NOT NULL)
    GROUP BY vendor, po
), orders AS (
    SELECT vendor, po,
           b.total::DECIMAL(22, 2) AS invoice_total,
           c.total::DECIMAL(22, 2) AS oa_total,
           s.total::DECIMAL(22, 2) AS statement_total,
           coalesce(b.total = c.total AND currencies = 1, b.total IS NULL AND c.total IS NULL)
               AS totals_agree,
           CASE WHEN b.documents IS NULL AND c.documents IS NULL THEN 'statement_only'
                WHEN c.documents IS NULL THEN 'invoice_only'
                WHEN b.documents IS NULL THEN 'oa_only'
                WHEN currencies > 1 THEN 'not_comparable'
                WHEN b.total <> c.total THEN 'total_mismatch'
                WHEN s.lines IS NULL THEN 'not_on_statement'
                WHEN s.amounts < s.lines THEN 'not_comparable'
                WHEN s.total <> b.total THEN 'statement_mismatch'
                ELSE 'match' END AS status
    FROM billed b FULL JOIN confirmed c USING (vendor, po) FULL JOIN stated s USING (vendor, po)
), billed_lines AS (
    SELECT vendor, s.po, product_code, count(*) AS lines, sum(ship_qty) AS quantity,
           min(net_price) AS low, max(net_price) AS high,
           bool_or(ship_qty IS NULL OR net_price IS NULL) AS gaps
    FROM invoice_line_items JOIN invoice_summary s USING (invoice_id)
    GROUP BY ALL
), confirmed_lines AS (
    SELECT vendor, s.po, product_code, count(*) AS lines, sum(qty) AS quantity,
           min(net_price) AS low, max(net_price) AS high,
           bool_or(qty IS NULL OR net_price IS NULL) AS gaps,
           count(*) FILTER (extension = 0) = count(*) AS free
    FROM oa_line_items JOIN oa_summary s USING (oa_id)
    GROUP BY ALL
), products AS (
    SELECT coalesce(b.vendor, c.vendor) AS vendor,
           coalesce(b.po, c.po) AS po,
           coalesce(b.product_code, c.product_code) AS product_code,
           coalesce(b.lines, 0) AS invoice_lines,
           coalesce(c.lines, 0) AS oa_lines,
           b.quantity::DECIMAL(22, 3) AS shipped_qty,
           c.quantity::DECIMAL(22, 3) AS confirmed_qty,
           b.low AS invoice_min_price, b.high AS invoice_max_price,
           c.low AS oa_min_price, c.high AS oa_max_price,
           c.free,
           CASE WHEN c.lines IS NULL THEN 'invoice_only'
                WHEN b.lines IS NULL THEN 'oa_only'
                WHEN b.gaps OR c.gaps OR (SELECT count(DISTINCT currency) FROM invoice_summary s
                                          WHERE s.vendor = b.vendor AND s.po = b.po) > 1
                    THEN 'not_comparable'
                WHEN b.quantity <> c.quantity THEN 'qty_mismatch'
                WHEN b.low <> c.low OR b.high <> c.high THEN 'price_mismatch'
                ELSE 'match' END AS status
    FROM billed_lines b
    FULL JOIN confirmed_lines c
      ON b.vendor = c.vendor AND b.po = c.po AND b.product_code IS NOT DISTINCT FROM c.product_code
)
SELECT check_level, vendor, po, product_code, status,
       expected::DECIMAL(24, 4) AS expected, actual::DECIMAL(24, 4) AS actual
FROM (
    SELECT 'total', vendor, po, NULL, status, oa_total, invoice_total
    FROM orders WHERE NOT totals_agree
    UNION ALL
    SELECT 'statement', vendor, po, NULL, status, invoice_total, statement_total
    FROM orders WHERE totals_agree AND status <> 'match'
    UNION ALL
    SELECT 'line', vendor, po, product_code, status, confirmed_qty, shipped_qty
    FROM products
    WHERE status NOT IN ('match', 'price_mismatch') AND NOT (status = 'oa_only' AND free)
    UNION ALL
    SELECT 'line', vendor, po, product_code, status, oa_max_price, invoice_max_price
    FROM products WHERE status = 'price_mismatch' AND oa_max_price <> invoice_max_price
    UNION ALL
    SELECT 'line', vendor, po, product_code, status, oa_min_price, invoice_min_price
    FROM products WHERE status = 'price_mismatch' AND oa_max_price = invoice_max_price
) found(check_level, vendor, po, product_code, status, expected, actual)
