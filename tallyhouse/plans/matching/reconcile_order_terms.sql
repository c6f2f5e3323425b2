SELECT i.invoice_id, field_name, o.oa_id, i.vendor, i.order_no, invoice_value, oa_value
FROM invoice_summary i
JOIN oa_summary o ON o.vendor = i.vendor AND o.order_no = i.order_no,
LATERAL (VALUES ('po', i.po, o.po, ''),
                ('account_no', i.account_no, o.account_no, ''),
                ('order_date', i.order_date::VARCHAR, o.order_date::VARCHAR, ''),
                ('terms', i.terms, o.terms, 'abcdefghijklmnopqrstuvwxyz'),
                ('freight_terms', i.freight_terms, o.freight_terms, 'abcdefghijklmnopqrstuvwxyz')
        ) compared(field_name, invoice_value, oa_value, folded)
WHERE translate(invoice_value, folded, upper(folded)) <> translate(oa_value, folded, upper(folded))
