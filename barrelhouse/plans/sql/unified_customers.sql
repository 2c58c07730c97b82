SELECT substr(trim(customer_id), 1, 50) AS customer_id, substr(trim(full_name), 1, 150) AS full_name,
       CAST(CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(birth_date), '%Y-%m-%d')
                 WHEN regexp_full_match(trim(birth_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(birth_date), '%m/%d/%Y')
                 WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d') END AS DATE) AS birth_date,
       'Retail' AS customer_type, trim(city) AS city, trim(state_province) AS state_province, trim(postal_code) AS postal_code
FROM retail_customers
UNION ALL
SELECT substr(trim(customer_id), 1, 50), substr(trim(company_name), 1, 150), CAST(NULL AS DATE), 'Wholesale',
       trim(city), trim(state_province), trim(postal_code)
FROM wholesale_customers
