-- revenue_monthly_stream: monthly totals over distinct lines with a calendar day.
WITH u AS (SELECT DISTINCT f.* FROM fact_sales f WHERE f.DateKey IN (SELECT DateKey FROM dim_date))
SELECT CAST(date_trunc('month', d.Date) AS DATE) AS Month, CAST(COALESCE(SUM(u.Qty * u.UnitPrice * (1 - u.Discount)), 0) AS DOUBLE) AS Revenue,
       CAST(COUNT(DISTINCT u.SalesLineID) AS BIGINT) AS Lines
FROM u JOIN dim_date d ON d.DateKey = u.DateKey GROUP BY 1
