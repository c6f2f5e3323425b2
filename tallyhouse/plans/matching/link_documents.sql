WITH RECURSIVE docs AS (
    SELECT 'invoice' AS doc_type, invoice_id AS doc_id, vendor, po, order_no, total AS amount
    FROM invoice_summary
    UNION ALL
    SELECT 'oa', oa_id, vendor, po, order_no, -total FROM oa_summary
), links AS (
    SELECT DISTINCT vendor, a.po, b.po AS other FROM docs a JOIN docs b USING (vendor, order_no)
), reached AS (
    SELECT vendor, po, po AS other FROM docs
    UNION
    SELECT r.vendor, r.po, l.other FROM reached r JOIN links l ON l.vendor = r.vendor AND l.po = r.other
), cases AS (
    SELECT vendor, po, min(other) AS case_po, count(DISTINCT other) AS case_pos
    FROM reached GROUP BY vendor, po
)
SELECT doc_type, doc_id, vendor, case_po,
       count(*) OVER whole AS case_documents,
       case_pos,
       (sum(amount) OVER whole)::DECIMAL(22, 2) AS case_balance
FROM docs JOIN cases USING (vendor, po)
WINDOW whole AS (PARTITION BY vendor, case_po)
