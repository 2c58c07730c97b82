, held AS (SELECT DISTINCT invoice_id, product_id FROM fact WHERE units > 0),
sold AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
    FROM held a JOIN held b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, p.n AS invoices_both, a.n AS invoices_a, b.n AS invoices_b,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT invoice_id) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
