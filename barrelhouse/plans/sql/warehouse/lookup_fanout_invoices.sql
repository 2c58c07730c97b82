SELECT p.invoice_id, p.priced_lines, CAST(coalesce(f.fact_rows, 0) AS BIGINT) AS fact_rows
FROM (SELECT billing_id AS invoice_id, CAST(count(*) AS BIGINT) AS priced_lines FROM priced GROUP BY billing_id) p
LEFT JOIN (SELECT invoice_id, count(*) AS fact_rows FROM fact GROUP BY invoice_id) f USING (invoice_id)
WHERE p.priced_lines <> coalesce(f.fact_rows, 0)
