SELECT DISTINCT product_id FROM products pr
WHERE NOT EXISTS (SELECT 1 FROM price_history p WHERE upper(rtrim(p.product_id)) = upper(rtrim(pr.product_id)))
