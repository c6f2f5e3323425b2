WITH held AS (
    SELECT *,
           count(*) OVER (PARTITION BY vendor, product_code) AS orders,
           count(DISTINCT oa_id) OVER (PARTITION BY vendor) AS vendor_orders
    FROM (SELECT DISTINCT oa_id, vendor, product_code
          FROM oa_line_items JOIN oa_summary USING (oa_id)
          WHERE product_code <> '')
)
SELECT a.vendor, a.product_code, b.product_code AS companion_code,
       count(*) AS orders_with_both,
       a.orders AS orders_with_product,
       count(*) / a.orders AS confidence,
       (count(*) / a.orders) / (b.orders / a.vendor_orders) AS lift
FROM held a JOIN held b ON a.oa_id = b.oa_id AND a.product_code <> b.product_code
GROUP BY a.vendor, a.product_code, b.product_code, a.orders, b.orders, a.vendor_orders
HAVING count(*) >= 5 AND 2 * count(*) >= a.orders
