SELECT CAST(lines AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS invoices, CAST(sum(gross) AS DECIMAL(28,4)) AS gross
FROM totals GROUP BY lines
