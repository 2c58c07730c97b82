SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_name,
       EXISTS (SELECT 1 FROM holiday_sheet h
               WHERE h.holiday_name IS NOT NULL AND regexp_full_match(trim(h.holiday_date), '[0-9]+(\.[0-9]+)?')
                 AND DATE '1899-12-30' + CAST(floor(CAST(trim(h.holiday_date) AS DOUBLE)) AS INTEGER) = CAST(d AS DATE)) AS is_holiday,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM range(DATE '2002-01-01', DATE '2010-01-01', INTERVAL 1 DAY) t(d)
