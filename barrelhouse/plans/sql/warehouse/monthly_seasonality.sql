SELECT month, avg(CAST(litres AS DOUBLE)) AS mean_litres,
       avg(CAST(litres AS DOUBLE)) / (SELECT avg(CAST(litres AS DOUBLE)) FROM
           (SELECT sum(litres) AS litres FROM fact GROUP BY year, month)) AS ratio
FROM (SELECT year, month, sum(litres) AS litres FROM fact GROUP BY year, month) GROUP BY month
