SELECT DISTINCT customer_id, customer_type FROM customer_rows c
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.customer_id = c.customer_id)
