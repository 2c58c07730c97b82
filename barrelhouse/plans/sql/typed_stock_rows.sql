SELECT CAST(strptime(substr(stock_date, 1, 10), '%m/%d/%Y') AS DATE) AS stock_date, product_id,
       CAST(trim(variation) AS INTEGER) AS stock
FROM stock_moves
