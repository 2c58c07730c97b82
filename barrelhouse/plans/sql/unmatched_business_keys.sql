, known AS (
    SELECT 'product' AS dimension, upper(rtrim(substr(trim(product_id), 1, 50))) AS id FROM product_catalog WHERE trim(product_id) <> ''
    UNION SELECT 'customer', upper(rtrim(customer_id)) FROM customers
    UNION SELECT 'employee', upper(rtrim(employee_id)) FROM employees
),
named AS (
    SELECT 'product' AS dimension, upper(rtrim(product_id)) AS business_key, quantity, sale_date FROM lines
    UNION ALL SELECT 'customer', upper(rtrim(customer_id)), quantity, sale_date FROM lines
    UNION ALL SELECT 'employee', upper(rtrim(employee_id)), quantity, sale_date FROM lines
)
SELECT dimension, business_key, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, min(sale_date) AS first_sale,
       max(sale_date) AS last_sale, coalesce((dimension, ltrim(business_key)) IN (SELECT (dimension, id) FROM known WHERE id IS NOT NULL), false) AS matches_trimmed
FROM named n WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.dimension = n.dimension AND k.id = n.business_key)
GROUP BY dimension, business_key
