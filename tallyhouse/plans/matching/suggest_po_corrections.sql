WITH stray AS (
    SELECT vendor, po, upper(regexp_replace(po, '[^A-Za-z0-9]', '', 'g')) AS plain, sum(total) AS total
    FROM invoice_summary ANTI JOIN oa_summary USING (vendor, po)
    GROUP BY vendor, po
), unbilled AS (
    SELECT vendor, po, upper(regexp_replace(po, '[^A-Za-z0-9]', '', 'g')) AS plain, sum(total) AS total
    FROM oa_summary ANTI JOIN invoice_summary USING (vendor, po)
    GROUP BY vendor, po
)
SELECT vendor, s.po, u.po AS suggested_po,
       levenshtein(s.plain, u.plain)::INT AS distance,
       (s.total - u.total)::DECIMAL(22, 2) AS difference
FROM stray s JOIN unbilled u USING (vendor)
WHERE s.plain <> '' AND u.plain <> '' AND distance <= 1
QUALIFY row_number() OVER (PARTITION BY vendor, s.po ORDER BY distance, abs(difference), u.po) = 1
