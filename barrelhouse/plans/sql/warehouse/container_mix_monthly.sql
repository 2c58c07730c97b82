SELECT year, month,
       CAST(coalesce(sum(litres) FILTER (WHERE container = 'Bottle'), 0) AS DECIMAL(22,3)) AS bottle_litres,
       CAST(coalesce(sum(litres) FILTER (WHERE container = 'Can'), 0) AS DECIMAL(22,3)) AS can_litres,
       CAST(coalesce(sum(litres) FILTER (WHERE container = 'Unspecified'), 0) AS DECIMAL(22,3)) AS unspecified_litres
FROM fact GROUP BY year, month
