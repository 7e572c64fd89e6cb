-- mrr_movements: every customer against every month of the series, compared with the month before.
WITH s AS (
    SELECT CAST(date_trunc('month', d.Date) AS DATE) AS ms, f.CustomerID,
           COALESCE(SUM(f.Qty * f.UnitPrice * (1 - f.Discount)), 0) AS v
    FROM fact_sales f JOIN dim_date d ON d.DateKey = f.DateKey
    LEFT JOIN dim_customer cu ON cu.CustomerID = f.CustomerID
    WHERE f.IsSubscription = 1 GROUP BY 1, 2
),
g AS (SELECT CAST(x AS DATE) AS ms FROM (SELECT MIN(ms) lo, MAX(ms) hi FROM s) b,
      unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS t(x)),
k AS (SELECT DISTINCT CustomerID FROM s),
v AS (SELECT g.ms, k.CustomerID, COALESCE(s.v, 0) AS now
      FROM g CROSS JOIN k LEFT JOIN s ON s.ms = g.ms AND s.CustomerID IS NOT DISTINCT FROM k.CustomerID),
h AS (SELECT *, COALESCE(LAG(now) OVER w, 0) AS was,
             COALESCE(MAX(CASE WHEN now <> 0 THEN 1 ELSE 0 END)
                      OVER (PARTITION BY CustomerID ORDER BY ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ever
      FROM v WINDOW w AS (PARTITION BY CustomerID ORDER BY ms))
SELECT last_day(ms) AS Month, CAST(SUM(was) AS DOUBLE) AS Opening,
       CAST(SUM(CASE WHEN ever = 0 THEN now ELSE 0 END) AS DOUBLE) AS New,
       CAST(SUM(CASE WHEN ever = 1 AND was = 0 THEN now ELSE 0 END) AS DOUBLE) AS Reactivated,
       CAST(SUM(CASE WHEN was <> 0 AND now = 0 THEN -was ELSE 0 END) AS DOUBLE) AS Churned,
       CAST(SUM(CASE WHEN was <> 0 AND now <> 0 AND now > was THEN now - was ELSE 0 END) AS DOUBLE) AS Expansion,
       CAST(SUM(CASE WHEN was <> 0 AND now <> 0 AND now < was THEN now - was ELSE 0 END) AS DOUBLE) AS Contraction,
       CAST(SUM(now) AS DOUBLE) AS MRR
FROM h GROUP BY ms
