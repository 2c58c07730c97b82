SELECT region, CAST(rank AS INTEGER) AS rank, product_id, litres FROM (
    SELECT region, product_id, CAST(sum(litres) AS DECIMAL(22,3)) AS litres,
           row_number() OVER (PARTITION BY region ORDER BY sum(litres) DESC, product_id) AS rank
    FROM fact WHERE customer_type = 'Retail' AND year = 2008 AND category IN ('Cola', 'Soda')
    GROUP BY region, product_id) WHERE rank <= 10
