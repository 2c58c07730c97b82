SELECT pid AS product_id, price_date, CAST(count(*) AS BIGINT) AS price_rows,
       CAST(count(DISTINCT unit_price) AS BIGINT) AS distinct_prices
FROM prices GROUP BY pid, price_date HAVING count(*) > 1
