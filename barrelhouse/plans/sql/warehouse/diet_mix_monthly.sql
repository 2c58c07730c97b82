SELECT year, month,
       CAST(coalesce(sum(litres) FILTER (WHERE is_diet), 0) AS DECIMAL(22,3)) AS diet_litres,
       CAST(coalesce(sum(litres) FILTER (WHERE NOT is_diet), 0) AS DECIMAL(22,3)) AS regular_litres
FROM fact GROUP BY year, month
