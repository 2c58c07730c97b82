SELECT category, CAST(n AS BIGINT) AS months, slope, sy / n - slope * (n - 1) / 2.0 AS intercept,
       sy / n - slope * (n - 1) / 2.0 + slope * n AS next_month_litres
FROM (
    SELECT category, n, sy,
           CASE WHEN n * stt - st * st <> 0 THEN (n * sty - st * sy) / (n * stt - st * st) ELSE 0.0 END AS slope
    FROM (
        SELECT m.category, b.n, sum(CAST(m.litres AS DOUBLE)) AS sy, sum(CAST(m.t AS DOUBLE) * CAST(m.litres AS DOUBLE)) AS sty,
               b.n * (b.n - 1) / 2.0 AS st, (b.n - 1) * b.n * (2 * b.n - 1) / 6.0 AS stt
        FROM (SELECT category, (year * 12 + month - 1) - (SELECT min(year * 12 + month - 1) FROM fact) AS t, sum(litres) AS litres
              FROM fact GROUP BY category, year, month) m,
             (SELECT CAST(max(year * 12 + month - 1) - min(year * 12 + month - 1) + 1 AS DOUBLE) AS n FROM fact) b
        GROUP BY m.category, b.n))
