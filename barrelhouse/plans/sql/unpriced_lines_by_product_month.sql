SELECT upper(rtrim(l.product_id)) AS product_id, year(sale_date) AS year, month(sale_date) AS month,
       count(*) AS unpriced_lines, CAST(sum(quantity) AS BIGINT) AS unpriced_units, first_price_date
FROM lines l LEFT JOIN (SELECT pid, min(price_date) AS first_price_date FROM prices GROUP BY pid) ON pid = upper(rtrim(l.product_id))
WHERE first_price_date IS NULL OR first_price_date > sale_date GROUP BY ALL
