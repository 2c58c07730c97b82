SELECT product_id, stock_date, stock FROM stock WHERE stock < 0
