WITH billed_lines AS (
    SELECT vendor, s.po, product_code, count(*) AS lines, sum(ship_qty) AS quantity,
           min(net_price) AS low, max(net_price) AS high,
           bool_or(ship_qty IS NULL OR net_price IS NULL) AS gaps
    FROM invoice_line_items JOIN invoice_summary s USING (invoice_id)
    GROUP BY ALL
), confirmed_lines AS (
    SELECT vendor, s.po, product_code, count(*) AS lines, sum(qty) AS quantity,
           min(net_price) AS low, max(net_price) AS high,
           bool_or(qty IS NULL OR net_price IS NULL) AS gaps
    FROM oa_line_items JOIN oa_summary s USING (oa_id)
    GROUP BY ALL
)
SELECT coalesce(b.vendor, c.vendor) AS vendor,
       coalesce(b.po, c.po) AS po,
       coalesce(b.product_code, c.product_code) AS product_code,
       coalesce(b.lines, 0) AS invoice_lines,
       coalesce(c.lines, 0) AS oa_lines,
       b.quantity::DECIMAL(22, 3) AS shipped_qty,
       c.quantity::DECIMAL(22, 3) AS confirmed_qty,
       b.low AS invoice_min_price, b.high AS invoice_max_price,
       c.low AS oa_min_price, c.high AS oa_max_price,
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
