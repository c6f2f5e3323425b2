WITH bills AS (
    SELECT vendor, po, order_no, invoice_id AS id, invoice_date AS dated, total
    FROM invoice_summary WHERE total <> 0 AND invoice_date IS NOT NULL
), combinations AS (
    SELECT vendor, po, [a.id, b.id] AS ids, a.total + b.total AS amount,
           least(a.dated, b.dated) AS earliest, greatest(a.dated, b.dated) AS latest
    FROM bills a JOIN bills b USING (vendor, po, order_no)
    WHERE a.id < b.id
    UNION ALL
    SELECT vendor, po, [a.id, b.id, c.id], a.total + b.total + c.total,
           least(a.dated, b.dated, c.dated), greatest(a.dated, b.dated, c.dated)
    FROM bills a JOIN bills b USING (vendor, po, order_no) JOIN bills c USING (vendor, po, order_no)
    WHERE a.id < b.id AND b.id < c.id
)
SELECT statement_line_id, vendor, po, l.amount,
       count(*) OVER (PARTITION BY statement_line_id) AS explanations,
       ids[1] AS first_invoice_id, ids[2] AS second_invoice_id, ids[3] AS third_invoice_id
FROM (SELECT DISTINCT * FROM statement_lines WHERE invoice_no IS NULL) l
JOIN combinations USING (vendor, po, amount)
WHERE latest <= statement_date AND statement_date - earliest <= 60
QUALIFY row_number() OVER (PARTITION BY statement_line_id ORDER BY len(ids), ids) = 1
