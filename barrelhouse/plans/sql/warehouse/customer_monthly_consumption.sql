SELECT customer_id, year, month, CAST(sum(litres) AS DECIMAL(22,3)) AS litres, CAST(sum(units) AS BIGINT) AS units,
       CAST(count(DISTINCT invoice_id) AS BIGINT) AS invoices
FROM fact GROUP BY customer_id, year, month
