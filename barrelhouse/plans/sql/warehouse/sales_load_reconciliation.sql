, sold AS (
    SELECT 'legacy' AS source, CAST(sold_at AS DATE) AS sale_date, product_id, customer_id, employee_id, quantity
    FROM legacy_invoice_lines
    UNION ALL
    SELECT 'current', CAST(strptime(substr(sale_date, 1, 10), '%Y-%m-%d') AS DATE), product_id, customer_id, employee_id,
           CAST(trim(quantity) AS INTEGER)
    FROM current_invoice_lines
),
fates AS (
    SELECT s.*, (SELECT count(*) FROM prices p WHERE p.pid = upper(rtrim(s.product_id)) AND p.price_date =
                    (SELECT max(q.price_date) FROM prices q WHERE q.pid = upper(rtrim(s.product_id)) AND q.price_date <= s.sale_date)) AS n_prices,
           (SELECT count(*) FROM products p WHERE upper(rtrim(p.product_id)) = upper(rtrim(s.product_id))) AS n_products,
           (SELECT count(*) FROM customer_regions c WHERE upper(rtrim(c.customer_id)) = upper(rtrim(s.customer_id))) AS n_customers,
           (SELECT count(*) FROM employees e WHERE upper(rtrim(e.employee_id)) = upper(rtrim(s.employee_id))) AS n_employees
    FROM sold s
)
SELECT source, year(sale_date) AS year, month(sale_date) AS month, count(*) AS lines,
       count(*) FILTER (WHERE n_prices = 0) AS unpriced, count(*) FILTER (WHERE n_prices > 0 AND n_products = 0) AS uncatalogued,
       count(*) FILTER (WHERE n_prices > 0 AND n_products > 0) AS loaded,
       CAST(coalesce(sum(quantity) FILTER (WHERE n_prices > 0 AND n_products > 0), 0) AS BIGINT) AS loaded_units,
       CAST(sum(n_prices * n_products * greatest(n_customers, 1) * greatest(n_employees, 1)) AS BIGINT) AS fact_rows
FROM fates GROUP BY ALL
