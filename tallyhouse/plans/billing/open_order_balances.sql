WITH confirmed AS (
    SELECT vendor, po, sum(total)::DECIMAL(22, 2) AS confirmed_total, max(ship_date) AS due_date
    FROM oa_summary GROUP BY vendor, po
), billed AS (
    SELECT vendor, po, sum(total) AS total, count(DISTINCT currency) AS currencies
    FROM invoice_summary GROUP BY vendor, po
)
SELECT vendor, po, confirmed_total,
       coalesce(total, 0)::DECIMAL(22, 2) AS billed_total,
       (confirmed_total - billed_total)::DECIMAL(22, 2) AS open_amount,
       due_date,
       (DATE '2025-12-31' - due_date)::INT AS days_overdue,
       CASE WHEN due_date IS NULL THEN 'undated'
            WHEN days_overdue > 90 THEN 'over_90'
            WHEN days_overdue > 60 THEN '61_90'
            WHEN days_overdue > 30 THEN '31_60'
            WHEN days_overdue > 0 THEN '1_30'
            ELSE 'not_due' END AS age_band
FROM confirmed LEFT JOIN billed USING (vendor, po)
WHERE coalesce(currencies, 1) = 1 AND open_amount > 0
