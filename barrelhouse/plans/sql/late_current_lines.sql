SELECT billing_id, CAST(count(*) AS BIGINT) AS late_lines, min(d) AS first_date, max(d) AS last_date
FROM (SELECT billing_id, CAST(try_strptime(substr(sale_date, 1, 10), '%Y-%m-%d') AS DATE) AS d FROM current_invoice_lines)
WHERE d < DATE '2009-01-01' GROUP BY billing_id
