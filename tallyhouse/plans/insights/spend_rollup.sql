WITH levels(depth, rollup_level) AS (VALUES (1, 'currency'), (2, 'vendor'), (3, 'year'), (4, 'month'))
SELECT rollup_level,
       currency,
       CASE WHEN depth >= 2 THEN s.vendor END AS vendor,
       CASE WHEN depth >= 3 THEN year(invoice_date)::INT END AS invoice_year,
       CASE WHEN depth >= 4 THEN month(invoice_date)::INT END AS invoice_month,
       count(*) AS invoices,
       count(DISTINCT po) AS po_count,
       sum(total)::DECIMAL(22, 2) AS spend,
       coalesce(sum(total) FILTER (total < 0), 0)::DECIMAL(22, 2) AS credits
FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM invoice_summary) s JOIN levels USING (depth)
GROUP BY 1, 2, 3, 4, 5
