WITH orders AS (
    SELECT oa_id, vendor, order_no, po, total, ingested_at + to_hours(90 * 24) AS deadline
    FROM oa_summary
), arrivals AS (
    SELECT ingested_at FROM invoice_summary UNION ALL SELECT ingested_at FROM oa_summary
)
SELECT *
FROM orders o
WHERE deadline < (SELECT max(ingested_at) FROM arrivals)
  AND NOT EXISTS (SELECT 1 FROM invoice_summary i
                  WHERE i.vendor = o.vendor AND i.order_no = o.order_no AND i.ingested_at <= deadline)
