, bought AS (
    SELECT customer_id, date_trunc('month', sale_date) AS month_day, litres,
           min(date_trunc('month', sale_date)) OVER (PARTITION BY customer_id) AS cohort
    FROM fact WHERE customer_type <> 'Unknown'
),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS n FROM bought GROUP BY cohort)
SELECT CAST(b.cohort AS DATE) AS cohort_month, CAST(date_diff('month', b.cohort, month_day) AS INTEGER) AS months_since,
       s.n AS cohort_size, count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / CAST(s.n AS DOUBLE) AS retention,
       CAST(sum(litres) AS DECIMAL(22,3)) AS litres
FROM bought b JOIN sizes s ON s.cohort = b.cohort GROUP BY b.cohort, month_day, s.n
