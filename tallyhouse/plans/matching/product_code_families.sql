WITH RECURSIVE swaps AS (
    SELECT i.vendor, il.product_code AS billed, ol.product_code AS confirmed
    FROM invoice_line_items il
    JOIN invoice_summary i USING (invoice_id)
    JOIN oa_summary o ON o.vendor = i.vendor AND o.order_no = i.order_no
    JOIN oa_line_items ol
      ON ol.oa_id = o.oa_id AND ol.line_no = il.line_no AND ol.net_price = il.net_price
    WHERE il.product_code <> ol.product_code AND il.product_code <> '' AND ol.product_code <> ''
), links AS (
    SELECT vendor, billed AS code, confirmed AS other FROM swaps
    UNION ALL
    SELECT vendor, confirmed, billed FROM swaps
), reached AS (
    SELECT vendor, code, code AS other FROM links
    UNION
    SELECT r.vendor, r.code, l.other
    FROM reached r JOIN links l ON l.vendor = r.vendor AND l.code = r.other
)
SELECT vendor, code AS product_code, min(other) AS family_code, count(DISTINCT other) AS family_size,
       (SELECT count(*) FROM links l WHERE l.vendor = r.vendor AND l.code = r.code) AS substitutions
FROM reached r
GROUP BY vendor, code
