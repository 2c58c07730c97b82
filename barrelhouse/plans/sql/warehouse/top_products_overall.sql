SELECT CAST(rank AS INTEGER) AS rank, product_id, litres FROM (
    SELECT product_id, CAST(sum(litres) AS DECIMAL(22,3)) AS litres,
           row_number() OVER (ORDER BY sum(litres) DESC, product_id) AS rank
    FROM fact GROUP BY product_id) WHERE rank <= 10
