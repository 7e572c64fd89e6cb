-- budget_variance: actuals left joined to budget rows, no per-day expansion.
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
a AS (SELECT year(Date) * 10000 + month(Date) * 100 + 1 AS DateKeyMonth, Category, ChannelName, COALESCE(SUM(Revenue), 0) AS r
      FROM s WHERE Date IS NOT NULL AND Category IS NOT NULL AND ChannelName IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT fb.DateKey, fb.Category, c.ChannelName, fb.BudgetRevenue FROM fact_budget fb LEFT JOIN dim_channel c ON c.ChannelID = fb.ChannelID)
SELECT CAST(a.DateKeyMonth AS INTEGER) AS DateKeyMonth, strftime(strptime(CAST(a.DateKeyMonth AS VARCHAR), '%Y%m%d'), '%Y-%m') AS Month,
       a.Category, a.ChannelName, CAST(a.r AS DOUBLE) AS Revenue, CAST(b.BudgetRevenue AS DOUBLE) AS BudgetRevenue,
       CAST(a.r - b.BudgetRevenue AS DOUBLE) AS VarToBudget,
       CASE WHEN b.BudgetRevenue = 0 THEN NULL ELSE CAST(a.r - b.BudgetRevenue AS DOUBLE) / CAST(b.BudgetRevenue AS DOUBLE) END AS VarPct
FROM a LEFT JOIN b ON b.DateKey = a.DateKeyMonth AND b.Category = a.Category AND b.ChannelName = a.ChannelName
ORDER BY a.DateKeyMonth
