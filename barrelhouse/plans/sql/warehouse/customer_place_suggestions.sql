, addresses AS (
    SELECT substr(trim(customer_id), 1, 50) AS customer_id, trim(city) AS city, trim(state_province) AS state, trim(postal_code) AS postal_code
    FROM retail_customers
    UNION ALL SELECT substr(trim(customer_id), 1, 50), trim(city), trim(state_province), trim(postal_code) FROM wholesale_customers
),
lost AS (
    SELECT DISTINCT customer_id, upper(city) AS city, upper(state) AS state, upper(postal_code) AS postal_code FROM addresses a
    WHERE NOT EXISTS (SELECT 1 FROM geo g WHERE lower(g.city) = lower(a.city) AND lower(g.state) = lower(a.state))
),
places AS (
    SELECT DISTINCT upper(postal_code) AS code, upper(city) AS place_city, upper(state) AS place_state,
           upper(sales_region) AS place_region
    FROM geo WHERE postal_code <> ''
),
sales AS (SELECT customer_id, count(*) AS n, sum(litres) AS litres FROM fact WHERE unknown_geo GROUP BY customer_id)
SELECT l.customer_id, city, state, postal_code, place_city, place_state, place_region,
       coalesce(s.n, 0) AS fact_rows, CAST(coalesce(s.litres, 0) AS DECIMAL(22,3)) AS litres
FROM lost l LEFT JOIN places ON code = postal_code LEFT JOIN sales s ON s.customer_id = l.customer_id
