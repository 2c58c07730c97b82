SELECT 'priced_lines' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM priced
UNION ALL SELECT 'invoice_totals', CAST(count(*) AS BIGINT) FROM totals
UNION ALL SELECT 'best_discount', CAST(count(*) AS BIGINT) FROM best
