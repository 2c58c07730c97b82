SELECT year, month, customer_type, CAST(sum(litres) AS DECIMAL(22,3)) AS litres, CAST(sum(units) AS BIGINT) AS units
FROM fact GROUP BY year, month, customer_type
