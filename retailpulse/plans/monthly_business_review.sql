-- monthly_business_review: one row per calendar month.
WITH s AS (
    SELECT f.SalesLineID, f.DateKey, d.Date, f.ProductID, p.Category, p.Subcategory,
           f.ChannelID, c.ChannelName, c.Type, f.CustomerID, cu.Region, cu.Country, cu.Segment,
           f.Qty, f.UnitPrice, f.Discount, f.Cost, f.IsSubscription,
           f.Qty * f.UnitPrice * (1 - f.Discount) AS Revenue,
           f.Qty * f.Cost AS CostAmt
    FROM fact_sales f
    LEFT JOIN dim_date d ON d.DateKey = f.DateKey
    LEFT JOIN dim_product p ON p.ProductID = f.ProductID
    LEFT JOIN dim_channel c ON c.ChannelID = f.ChannelID
    LEFT JOIN dim_customer cu ON cu.CustomerID = f.CustomerID
),
months AS (SELECT DISTINCT CAST(date_trunc('month', Date) AS DATE) AS ms FROM dim_date),
sa AS (SELECT CAST(date_trunc('month', Date) AS DATE) AS ms, SUM(Revenue) AS r, SUM(CostAmt) AS c,
              SUM(CASE WHEN IsSubscription = 1 THEN Revenue END) AS mrr
       FROM s WHERE Date IS NOT NULL GROUP BY 1),
w AS (SELECT CAST(date_trunc('month', d.Date) AS DATE) AS ms, SUM(Sessions) AS se, SUM(Conversions) AS co, SUM(Spend) AS sp
      FROM fact_web f JOIN dim_date d ON d.DateKey = f.DateKey GROUP BY 1),
b AS (SELECT DateKey, SUM(BudgetRevenue) AS br FROM fact_budget GROUP BY DateKey)
SELECT months.ms AS Month, CAST(COALESCE(sa.r, 0) AS DOUBLE) AS Revenue, CAST(COALESCE(sa.c, 0) AS DOUBLE) AS Cost,
       CAST(COALESCE(sa.mrr, 0) AS DOUBLE) AS MRR, CAST(COALESCE(b.br, 0) AS DOUBLE) AS BudgetRevenue,
       CAST(COALESCE(w.se, 0) AS BIGINT) AS Sessions, CAST(COALESCE(w.co, 0) AS BIGINT) AS Conversions,
       CAST(COALESCE(w.sp, 0) AS DOUBLE) AS Spend,
       CASE WHEN COALESCE(w.sp, 0) = 0 THEN NULL ELSE CAST(COALESCE(sa.r, 0) AS DOUBLE) / CAST(w.sp AS DOUBLE) END AS ROAS
FROM months LEFT JOIN sa ON sa.ms = months.ms LEFT JOIN w ON w.ms = months.ms
LEFT JOIN b ON b.DateKey = year(months.ms) * 10000 + month(months.ms) * 100 + 1
