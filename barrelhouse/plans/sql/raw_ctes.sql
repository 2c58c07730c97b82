-- Shared DuckDB expressions over the raw extracts.
lines AS (
    SELECT CAST(billing_id AS VARCHAR) AS billing_id, CAST(sold_at AS DATE) AS sale_date,
           customer_id, employee_id, product_id, quantity, region
    FROM legacy_invoice_lines
    UNION ALL
    SELECT billing_id, CAST(strptime(substr(sale_date, 1, 10), '%Y-%m-%d') AS DATE) AS sale_date,
           customer_id, employee_id, product_id, CAST(trim(quantity) AS INTEGER) AS quantity, region
    FROM current_invoice_lines
),
prices AS (
    SELECT upper(rtrim(product_id)) AS pid,
           CAST(strptime(substr(price_date, 1, 10), '%Y-%m-%d') AS DATE) AS price_date,
           CAST(trim(unit_price) AS DECIMAL(12,4)) AS unit_price
    FROM price_history
),
rules AS (
    SELECT CAST(strptime(substr(valid_from, 1, 10), '%Y-%m-%d') AS DATE) AS valid_from,
           CAST(strptime(substr(valid_to, 1, 10), '%Y-%m-%d') AS DATE) AS valid_to,
           CAST(trim(min_invoice_amount) AS DECIMAL(12,4)) AS min_invoice_amount,
           CAST(trim(discount_pct) AS DECIMAL(5,2)) AS discount_pct
    FROM discount_rules
),
geo_ranked AS (
    SELECT substr(trim(city), 1, 100) AS city, substr(trim(state), 1, 100) AS state,
           substr(trim(postal_code), 1, 20) AS postal_code, substr(trim(sales_region), 1, 50) AS sales_region
    FROM geo_places WHERE postal_code IS NOT NULL
),
geo AS (
    SELECT city, state, postal_code, sales_region FROM (
        SELECT *, row_number() OVER (PARTITION BY lower(city), lower(state), lower(postal_code), lower(sales_region)
                                     ORDER BY city, state, postal_code, sales_region) AS rn
        FROM geo_ranked) WHERE rn = 1
),
customers AS (
    SELECT substr(trim(customer_id), 1, 50) AS customer_id, substr(trim(full_name), 1, 150) AS full_name,
           'Retail' AS customer_type, trim(city) AS city, trim(state_province) AS state_province
    FROM retail_customers
    UNION ALL
    SELECT substr(trim(customer_id), 1, 50), substr(trim(company_name), 1, 150),
           'Wholesale', trim(city), trim(state_province)
    FROM wholesale_customers
),
customer_rows AS (
    -- one row per customer record and matching place (city and state, ignoring case)
    SELECT c.customer_id, c.full_name, c.customer_type, g.city AS g_city, g.state AS g_state, g.postal_code AS g_postal
    FROM customers c LEFT JOIN geo g ON lower(g.city) = lower(c.city) AND lower(g.state) = lower(c.state_province)
),
customer_regions AS (
    -- each customer row with the region of every sale-geography row at its place
    SELECT cr.customer_id, cr.customer_type, coalesce(sg.sales_region, 'Unknown') AS region,
           (sg.sales_region IS NULL) AS unknown_geo
    FROM customer_rows cr
    LEFT JOIN geo sg ON cr.g_city IS NOT NULL AND lower(sg.city) = lower(cr.g_city)
        AND lower(sg.state) = lower(cr.g_state) AND lower(sg.postal_code) = lower(cr.g_postal)
),
employees AS (
    SELECT substr(trim(employee_id), 1, 50) AS employee_id
    FROM employee_sheet WHERE employee_id IS NOT NULL AND trim(employee_id) <> ''
)
