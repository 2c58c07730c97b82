, applying AS (SELECT DISTINCT * FROM matches),
others AS (
    SELECT a.*, coalesce((SELECT max(o.discount_pct) FROM applying o WHERE o.billing_id = a.billing_id
                          AND (o.valid_from, o.valid_to, o.min_invoice_amount, o.discount_pct)
                              <> (a.valid_from, a.valid_to, a.min_invoice_amount, a.discount_pct)), -1) AS best_other
    FROM applying a
)
SELECT r.valid_from, r.valid_to, r.min_invoice_amount, r.discount_pct, count(o.billing_id) AS applied_invoices,
       count(*) FILTER (WHERE o.discount_pct > o.best_other) AS deciding_invoices,
       CAST(coalesce(sum(o.gross * (o.discount_pct - greatest(o.best_other, 0)) * 0.01) FILTER (WHERE o.discount_pct > o.best_other), 0)
            AS DECIMAL(32,8)) AS saving
FROM (SELECT DISTINCT * FROM rules) r
LEFT JOIN others o ON o.valid_from = r.valid_from AND o.valid_to = r.valid_to
    AND o.min_invoice_amount = r.min_invoice_amount AND o.discount_pct = r.discount_pct
GROUP BY r.valid_from, r.valid_to, r.min_invoice_amount, r.discount_pct
