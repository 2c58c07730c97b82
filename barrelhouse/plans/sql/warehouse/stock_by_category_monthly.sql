SELECT category, year, month, CAST(sum(stock) AS BIGINT) AS stock FROM (
    SELECT category, product_id, CAST(year(stock_date) AS INTEGER) AS year, CAST(month(stock_date) AS INTEGER) AS month, stock,
           stock_date = max(stock_date) OVER (PARTITION BY product_id, year(stock_date), month(stock_date)) AS is_last
    FROM stock) WHERE is_last GROUP BY category, year, month
