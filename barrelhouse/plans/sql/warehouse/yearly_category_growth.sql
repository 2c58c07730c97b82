SELECT y.category, y.year, y.litres, p.litres AS previous_litres,
       CASE WHEN p.litres <> 0 THEN CAST(y.litres AS DOUBLE) / CAST(p.litres AS DOUBLE) - 1 END AS growth
FROM (SELECT category, year, CAST(sum(litres) AS DECIMAL(22,3)) AS litres FROM fact GROUP BY category, year) y
LEFT JOIN (SELECT category, year, CAST(sum(litres) AS DECIMAL(22,3)) AS litres FROM fact GROUP BY category, year) p
  ON p.category = y.category AND p.year = y.year - 1
