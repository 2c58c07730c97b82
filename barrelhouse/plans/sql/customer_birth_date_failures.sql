SELECT trim(customer_id) AS customer_id, birth_date AS raw_value
FROM retail_customers
WHERE birth_date IS NOT NULL AND trim(birth_date) <> ''
  AND (CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(birth_date), '%Y-%m-%d')
            WHEN regexp_full_match(trim(birth_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(birth_date), '%m/%d/%Y')
            WHEN regexp_full_match(trim(birth_date), '[0-9]{8}') THEN try_strptime(trim(birth_date), '%Y%m%d') END) IS NULL
