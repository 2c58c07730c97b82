, days AS (
    SELECT rtrim(billing_id) AS billing_id, sale_date, count(*) AS date_lines FROM priced GROUP BY ALL
)
SELECT d.billing_id, d.sale_date, d.date_lines, a.gross,
       CAST(coalesce(max(r.discount_pct), 0) AS DECIMAL(5,2)) AS date_pct,
       CAST(round(a.gross * coalesce(max(r.discount_pct), 0) * 0.01, 2) AS DECIMAL(12,2)) AS date_discount, a.pct AS invoice_pct
FROM days d JOIN amounts a ON a.billing_id = d.billing_id
LEFT JOIN rules r ON a.gross >= r.min_invoice_amount AND d.sale_date BETWEEN r.valid_from AND r.valid_to
WHERE (SELECT count(*) FROM days o WHERE o.billing_id = d.billing_id) > 1
GROUP BY d.billing_id, d.sale_date, d.date_lines, a.gross, a.pct
