SELECT 'product' AS dimension, upper(rtrim(product_id)) AS business_key, CAST(count(*) AS BIGINT) AS rows
FROM products GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'employee', upper(rtrim(employee_id)), CAST(count(*) AS BIGINT) FROM employees GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'customer', upper(rtrim(customer_id)), CAST(count(*) AS BIGINT) FROM customer_rows GROUP BY 2 HAVING count(*) > 1
