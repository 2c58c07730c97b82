SELECT invoice_id, date_key, product_id, category, container, customer_type, region, units, litres
FROM fact
WHERE year IN (2008, 2009) AND customer_type IN ('Wholesale') AND container IN ('Can') AND region IN ('East', 'South')
