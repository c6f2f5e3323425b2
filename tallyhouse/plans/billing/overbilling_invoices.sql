WITH running AS (
    SELECT invoice_id, vendor, po, invoice_no, total,
           sum(total) OVER (PARTITION BY vendor, po ORDER BY invoice_date NULLS LAST, invoice_id)
               AS billed,
           count(DISTINCT currency) OVER (PARTITION BY vendor, po) AS currencies
    FROM invoice_summary
)
SELECT invoice_id, vendor, po, invoice_no, total,
       billed::DECIMAL(22, 2) AS billed_so_far,
       confirmed::DECIMAL(22, 2) AS confirmed_total,
       least(total, billed - confirmed)::DECIMAL(12, 2) AS excess
FROM running
JOIN (SELECT vendor, po, sum(total) AS confirmed FROM oa_summary GROUP BY ALL) USING (vendor, po)
WHERE currencies = 1 AND total > 0 AND billed > confirmed
