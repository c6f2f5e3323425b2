SELECT invoice_id, oa_id, vendor, order_no,
       i.total AS invoice_total,
       o.total AS oa_total,
       i.po = o.po AS same_po,
       greatest(i.ingested_at, o.ingested_at) AS matched_at
FROM invoice_summary i JOIN oa_summary o USING (vendor, order_no)
WHERE i.ingested_at BETWEEN o.ingested_at - to_hours(30 * 24) AND o.ingested_at + to_hours(120 * 24)
