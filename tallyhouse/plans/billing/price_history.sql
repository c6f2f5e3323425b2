WITH daily AS (
    SELECT vendor, product_code, order_date, arg_max(retail_price, oa_line_id) AS retail_price
    FROM oa_line_items JOIN oa_summary USING (oa_id)
    WHERE product_code IS NOT NULL AND retail_price IS NOT NULL AND order_date IS NOT NULL
    GROUP BY vendor, product_code, order_date
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY vendor, product_code ORDER BY order_date)
            - row_number() OVER (PARTITION BY vendor, product_code, retail_price ORDER BY order_date)
              AS island
    FROM daily
), periods AS (
    SELECT vendor, product_code, retail_price, min(order_date) AS valid_from, count(*) AS days_seen
    FROM islands GROUP BY vendor, product_code, retail_price, island
)
SELECT vendor, product_code, valid_from,
       lead(valid_from) OVER history AS valid_to,
       retail_price,
       lag(retail_price) OVER history AS previous_price,
       days_seen
FROM periods
WINDOW history AS (PARTITION BY vendor, product_code ORDER BY valid_from)
