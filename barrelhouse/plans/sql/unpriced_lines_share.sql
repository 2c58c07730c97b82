SELECT CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.pid = upper(rtrim(l.product_id))
                                                 AND p.price_date <= l.sale_date)) AS BIGINT) AS unpriced_lines,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.pid = upper(rtrim(l.product_id))
                                                 AND p.price_date <= l.sale_date)) AS DOUBLE) / count(*) AS unpriced_share
FROM lines l
