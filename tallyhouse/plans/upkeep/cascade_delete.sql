WITH docs AS (
    SELECT 'invoice' AS doc_type, vendor, invoice_no AS doc_no, total,
           (SELECT count(*) FROM invoice_line_items l WHERE l.invoice_id = s.invoice_id) AS lines
    FROM invoice_summary s
    UNION ALL
    SELECT 'oa', vendor, order_no, total,
           (SELECT count(*) FROM oa_line_items l WHERE l.oa_id = s.oa_id)
    FROM oa_summary s
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM delete_requests r
        WHERE r.doc_type = d.doc_type AND r.vendor = d.vendor AND r.doc_no = d.doc_no) AS gone
    FROM docs d
)
SELECT doc_type, vendor,
       count(*) FILTER (gone) AS documents_deleted,
       coalesce(sum(lines) FILTER (gone), 0)::BIGINT AS lines_deleted,
       count(*) FILTER (NOT gone) AS documents_left,
       coalesce(sum(lines) FILTER (NOT gone), 0)::BIGINT AS lines_left,
       coalesce(sum(total) FILTER (NOT gone), 0)::DECIMAL(22, 2) AS total_left
FROM marked
GROUP BY doc_type, vendor
