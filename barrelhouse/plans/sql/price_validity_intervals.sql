SELECT p.pid AS product_id, p.price_date AS valid_from,
       (SELECT min(p2.price_date) FROM prices p2 WHERE p2.pid = p.pid AND p2.price_date > p.price_date) AS valid_to,
       p.unit_price
FROM prices p
