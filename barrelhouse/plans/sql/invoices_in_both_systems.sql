SELECT o.billing_id, o.legacy_lines, n.current_lines, least(o.lo, n.lo) AS first_date, greatest(o.hi, n.hi) AS last_date
FROM (SELECT CAST(billing_id AS VARCHAR) AS billing_id, CAST(count(*) AS BIGINT) AS legacy_lines,
             min(CAST(sold_at AS DATE)) AS lo, max(CAST(sold_at AS DATE)) AS hi
      FROM legacy_invoice_lines GROUP BY 1) o
JOIN (SELECT trim(billing_id) AS billing_id, CAST(count(*) AS BIGINT) AS current_lines,
             min(CAST(try_strptime(substr(sale_date, 1, 10), '%Y-%m-%d') AS DATE)) AS lo,
             max(CAST(try_strptime(substr(sale_date, 1, 10), '%Y-%m-%d') AS DATE)) AS hi
      FROM current_invoice_lines GROUP BY 1) n USING (billing_id)
