SELECT product_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS days,
       count(*) FILTER (WHERE day = snapshot) AS snapshot_days, CAST(sum(level) AS DOUBLE) / count(*) AS average_stock,
       min(level) AS lowest_stock, count(*) FILTER (WHERE level <= 0) AS days_out
FROM (SELECT d.product_id, d.day, l.day AS snapshot, l.level
      FROM (SELECT product_id, CAST(unnest(generate_series(min(stock_date), (SELECT max(stock_date) FROM stock),
                                                           INTERVAL 1 DAY)) AS DATE) AS day
            FROM stock GROUP BY product_id) d
      ASOF JOIN (SELECT product_id, stock_date AS day, CAST(sum(stock) AS BIGINT) AS level
                 FROM stock GROUP BY product_id, stock_date) l
          ON l.product_id = d.product_id AND l.day <= d.day)
GROUP BY product_id, year(day), month(day)
