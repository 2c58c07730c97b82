SELECT day_type, CAST(count(*) AS BIGINT) AS days, CAST(sum(litres) AS DECIMAL(22,3)) AS litres,
       CAST(sum(litres) AS DOUBLE) / count(*) AS avg_litres
FROM (
    SELECT CAST(d AS DATE) AS day,
           CASE WHEN EXISTS (SELECT 1 FROM holiday_sheet h
                             WHERE h.holiday_name IS NOT NULL AND regexp_full_match(trim(h.holiday_date), '[0-9]+(\.[0-9]+)?')
                               AND DATE '1899-12-30' + CAST(floor(CAST(trim(h.holiday_date) AS DOUBLE)) AS INTEGER) = CAST(d AS DATE))
                THEN 'holiday' WHEN dayofweek(d) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
           coalesce((SELECT sum(litres) FROM fact f WHERE f.sale_date = CAST(d AS DATE)), 0) AS litres
    FROM range((SELECT min(sale_date) FROM fact), (SELECT max(sale_date) FROM fact) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
GROUP BY day_type
