SELECT CAST(first_date_key // 10000 AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS invoices,
       CAST(count(*) FILTER (WHERE invoice_discount > 0) AS BIGINT) AS discounted_invoices,
       CAST(sum(invoice_gross) AS DECIMAL(22,2)) AS gross, CAST(sum(invoice_discount) AS DECIMAL(22,2)) AS discount,
       CAST(sum(invoice_net) AS DECIMAL(22,2)) AS net
FROM invoices GROUP BY 1
