SELECT billing_id, sale_date, customer_id, employee_id, product_id, quantity, region, CAST(count(*) AS BIGINT) AS copies
FROM (
    SELECT CAST(billing_id AS VARCHAR) AS billing_id, strftime(sold_at, '%Y-%m-%d %H:%M:%S') AS sale_date,
           customer_id, employee_id, product_id, CAST(quantity AS VARCHAR) AS quantity, region
    FROM legacy_invoice_lines
    UNION ALL
    SELECT billing_id, sale_date, customer_id, employee_id, product_id, quantity, region FROM current_invoice_lines)
GROUP BY ALL HAVING count(*) > 1
