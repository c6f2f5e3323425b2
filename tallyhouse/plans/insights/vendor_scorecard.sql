WITH billed AS (
    SELECT vendor, po, CASE WHEN count(DISTINCT currency) = 1 THEN sum(total) END AS total
    FROM invoice_summary GROUP BY vendor, po
), confirmed AS (
    SELECT vendor, po, sum(total) AS total FROM oa_summary GROUP BY vendor, po
), orders AS (
    SELECT vendor, b.total - c.total AS difference
    FROM billed b FULL JOIN confirmed c USING (vendor, po)
), delays AS (
    SELECT vendor, min(invoice_date) - ship_date AS delay
    FROM oa_summary JOIN invoice_summary USING (vendor, order_no)
    WHERE invoice_date IS NOT NULL AND ship_date IS NOT NULL
    GROUP BY oa_id, vendor, ship_date
), medians AS (
    SELECT vendor, list_sort(list(delay))[(count(*) + 1) // 2]::INT AS median_delay_days
    FROM delays GROUP BY vendor
)
SELECT vendor,
       count(*) AS po_count,
       count(difference) AS comparable_pos,
       count(*) FILTER (difference = 0) AS matched_pos,
       count(*) FILTER (difference > 0) AS overbilled_pos,
       matched_pos / nullif(comparable_pos, 0) AS match_rate,
       median_delay_days
FROM orders LEFT JOIN medians USING (vendor)
GROUP BY vendor, median_delay_days
