WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY vendor, product_code) AS orders
    FROM (SELECT DISTINCT oa_id, vendor, product_code
          FROM oa_line_items JOIN oa_summary USING (oa_id)
          WHERE product_code <> '')
), rules AS (
    SELECT a.vendor, a.product_code, b.product_code AS companion_code,
           count(*) / a.orders AS confidence
    FROM held a JOIN held b ON a.oa_id = b.oa_id AND a.product_code <> b.product_code
    GROUP BY a.vendor, a.product_code, b.product_code, a.orders
    HAVING count(*) >= 5 AND 100 * count(*) >= 80 * a.orders
)
SELECT oa_id, vendor, product_code, companion_code, confidence
FROM held h JOIN rules USING (vendor, product_code)
WHERE NOT EXISTS (SELECT 1 FROM held c WHERE c.oa_id = h.oa_id AND c.product_code = companion_code)
