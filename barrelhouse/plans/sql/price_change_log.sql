SELECT product_id, price_date, unit_price, previous_price,
       CASE WHEN previous_price <> 0
            THEN CAST(unit_price - previous_price AS DOUBLE) / CAST(previous_price AS DOUBLE) * 100 END AS change_pct
FROM (
    SELECT d.pid AS product_id, d.price_date, d.unit_price,
           (SELECT max(p2.unit_price) FROM prices p2 WHERE p2.pid = d.pid AND p2.price_date =
               (SELECT max(p3.price_date) FROM prices p3 WHERE p3.pid = d.pid AND p3.price_date < d.price_date))
               AS previous_price
    FROM (SELECT DISTINCT pid, price_date, unit_price FROM prices) d)
