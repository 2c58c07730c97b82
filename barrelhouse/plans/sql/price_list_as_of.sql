SELECT p.pid AS product_id, p.price_date, p.unit_price FROM prices p
WHERE p.price_date = (SELECT max(p2.price_date) FROM prices p2 WHERE p2.pid = p.pid AND p2.price_date <= DATE '2008-06-30')
