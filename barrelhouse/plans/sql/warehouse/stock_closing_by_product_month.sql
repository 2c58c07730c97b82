SELECT product_id, year, month, max(stock_date) AS last_date,
       CAST(sum(stock) FILTER (WHERE is_last) AS BIGINT) AS stock, CAST(count(*) AS BIGINT) AS snapshots
FROM (SELECT product_id, CAST(year(stock_date) AS INTEGER) AS year, CAST(month(stock_date) AS INTEGER) AS month,
             stock_date, stock,
             stock_date = max(stock_date) OVER (PARTITION BY product_id, year(stock_date), month(stock_date)) AS is_last
      FROM stock)
GROUP BY product_id, year, month
