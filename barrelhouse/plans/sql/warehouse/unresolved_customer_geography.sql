SELECT (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) FROM customer_rows WHERE g_city IS NULL) AS customers,
       CAST(count(*) FILTER (WHERE unknown_geo) AS BIGINT) AS fact_rows, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE unknown_geo) AS DOUBLE) / count(*) AS share
FROM fact
