SELECT product_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       CAST(count(DISTINCT year * 100 + month) AS BIGINT) AS active_months, CAST(sum(litres) AS DECIMAL(22,3)) AS litres
FROM fact GROUP BY product_id
