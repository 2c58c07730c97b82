, bought AS (
    SELECT upper(rtrim(p.customer_id)) AS customer_id, max(sale_date) AS last_purchase,
           count(DISTINCT rtrim(p.billing_id)) AS invoices, CAST(sum(line_amount * (100 - a.pct) * 0.01) AS DECIMAL(32,8)) AS net
    FROM priced p JOIN amounts a ON a.billing_id = rtrim(p.billing_id)
    WHERE upper(rtrim(p.customer_id)) IN (SELECT upper(rtrim(customer_id)) FROM customers)
    GROUP BY ALL
)
SELECT customer_id, last_purchase, invoices, net,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY net) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM bought
