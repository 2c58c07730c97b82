SELECT employee_id, year, CAST(count(DISTINCT invoice_id) AS BIGINT) AS invoices, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(litres) AS DECIMAL(22,3)) AS litres
FROM fact GROUP BY employee_id, year
