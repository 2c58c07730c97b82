SELECT trim(employee_id) AS employee_id, 'employment_date' AS column_name, employment_date AS raw_value
FROM employee_sheet
WHERE employee_id IS NOT NULL AND trim(employee_id) <> '' AND employment_date IS NOT NULL AND trim(employment_date) <> ''
  AND (NOT regexp_full_match(trim(employment_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       OR try_strptime(trim(employment_date), '%m/%d/%Y') IS NULL)
UNION ALL
SELECT trim(employee_id), 'birth_date', birth_date
FROM employee_sheet
WHERE employee_id IS NOT NULL AND trim(employee_id) <> '' AND birth_date IS NOT NULL AND trim(birth_date) <> ''
  AND (NOT regexp_full_match(trim(birth_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       OR try_strptime(trim(birth_date), '%m/%d/%Y') IS NULL)
