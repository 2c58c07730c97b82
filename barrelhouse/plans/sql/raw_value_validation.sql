SELECT 'current_invoice_lines' AS table_name, 'sale_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE sale_date IS NOT NULL AND (NOT regexp_full_match(substr(sale_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(substr(sale_date, 1, 10), '%Y-%m-%d') IS NULL)) AS BIGINT) AS bad_values
FROM current_invoice_lines
UNION ALL
SELECT 'current_invoice_lines', 'quantity', count(*), count(*) FILTER (WHERE quantity IS NULL),
       count(*) FILTER (WHERE quantity IS NOT NULL AND TRY_CAST(trim(quantity) AS INTEGER) IS NULL)
FROM current_invoice_lines
UNION ALL
SELECT 'price_history', 'price_date', count(*), count(*) FILTER (WHERE price_date IS NULL),
       count(*) FILTER (WHERE price_date IS NOT NULL AND (NOT regexp_full_match(substr(price_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(substr(price_date, 1, 10), '%Y-%m-%d') IS NULL))
FROM price_history
UNION ALL
SELECT 'price_history', 'unit_price', count(*), count(*) FILTER (WHERE unit_price IS NULL),
       count(*) FILTER (WHERE unit_price IS NOT NULL AND TRY_CAST(trim(unit_price) AS DECIMAL(12,4)) IS NULL)
FROM price_history
UNION ALL
SELECT 'discount_rules', 'valid_from', count(*), count(*) FILTER (WHERE valid_from IS NULL),
       count(*) FILTER (WHERE valid_from IS NOT NULL AND (NOT regexp_full_match(substr(valid_from, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(substr(valid_from, 1, 10), '%Y-%m-%d') IS NULL))
FROM discount_rules
UNION ALL
SELECT 'discount_rules', 'valid_to', count(*), count(*) FILTER (WHERE valid_to IS NULL),
       count(*) FILTER (WHERE valid_to IS NOT NULL AND (NOT regexp_full_match(substr(valid_to, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(substr(valid_to, 1, 10), '%Y-%m-%d') IS NULL))
FROM discount_rules
UNION ALL
SELECT 'discount_rules', 'min_invoice_amount', count(*), count(*) FILTER (WHERE min_invoice_amount IS NULL),
       count(*) FILTER (WHERE min_invoice_amount IS NOT NULL AND TRY_CAST(trim(min_invoice_amount) AS DECIMAL(12,4)) IS NULL)
FROM discount_rules
UNION ALL
SELECT 'discount_rules', 'discount_pct', count(*), count(*) FILTER (WHERE discount_pct IS NULL),
       count(*) FILTER (WHERE discount_pct IS NOT NULL AND TRY_CAST(trim(discount_pct) AS DECIMAL(5,2)) IS NULL)
FROM discount_rules
UNION ALL
SELECT 'stock_moves', 'stock_date', count(*), count(*) FILTER (WHERE stock_date IS NULL),
       count(*) FILTER (WHERE stock_date IS NOT NULL AND (NOT regexp_full_match(substr(stock_date, 1, 10), '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR try_strptime(substr(stock_date, 1, 10), '%m/%d/%Y') IS NULL))
FROM stock_moves
UNION ALL
SELECT 'stock_moves', 'variation', count(*), count(*) FILTER (WHERE variation IS NULL),
       count(*) FILTER (WHERE variation IS NOT NULL AND TRY_CAST(trim(variation) AS INTEGER) IS NULL)
FROM stock_moves
