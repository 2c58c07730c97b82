SELECT product_id, detail, presentation, category, container, capacity_litres
FROM products WHERE category = 'Other' OR container = 'Unspecified' OR capacity_litres = 0
