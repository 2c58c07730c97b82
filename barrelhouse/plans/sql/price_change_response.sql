SELECT product_id, price_date, previous_price, unit_price, units_before, units_after,
       all_before - units_before AS others_before, all_after - units_after AS others_after,
       (units_after / nullif(units_before, 0)) / nullif((all_after - units_after) / nullif(all_before - units_before, 0), 0)
           AS response
FROM (
    SELECT c.product_id, c.price_date, c.previous_price, c.unit_price,
           CAST(coalesce(sum(l.quantity) FILTER (WHERE own AND l.sale_date < c.price_date), 0) AS BIGINT) AS units_before,
           CAST(coalesce(sum(l.quantity) FILTER (WHERE own AND l.sale_date >= c.price_date), 0) AS BIGINT) AS units_after,
           CAST(coalesce(sum(l.quantity) FILTER (WHERE l.sale_date < c.price_date), 0) AS BIGINT) AS all_before,
           CAST(coalesce(sum(l.quantity) FILTER (WHERE l.sale_date >= c.price_date), 0) AS BIGINT) AS all_after
    FROM (SELECT d.pid AS product_id, d.price_date, d.unit_price,
                 (SELECT max(p.unit_price) FROM prices p WHERE p.pid = d.pid AND p.price_date =
                     (SELECT max(q.price_date) FROM prices q WHERE q.pid = d.pid AND q.price_date < d.price_date))
                     AS previous_price
          FROM (SELECT DISTINCT pid, price_date, unit_price FROM prices) d) c
    LEFT JOIN (SELECT upper(rtrim(product_id)) AS pid, sale_date, quantity FROM lines) l
        ON l.sale_date BETWEEN c.price_date - 28 AND c.price_date + 27,
    LATERAL (SELECT coalesce(l.pid = c.product_id, false) AS own)
    WHERE c.previous_price <> c.unit_price
    GROUP BY ALL)
