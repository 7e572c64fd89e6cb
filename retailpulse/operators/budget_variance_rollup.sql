-- budget_variance_rollup: monthly totals of actuals and budget for every calendar month.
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
months AS (SELECT DISTINCT year(Date) * 10000 + month(Date) * 100 + 1 AS k FROM dim_date),
a AS (SELECT year(Date) * 10000 + month(Date) * 100 + 1 AS k, SUM(Revenue) AS r FROM s WHERE Date IS NOT NULL GROUP BY 1),
b AS (SELECT DateKey AS k, SUM(BudgetRevenue) AS br FROM fact_budget GROUP BY 1)
SELECT CAST(months.k AS INTEGER) AS DateKeyMonth, CAST(COALESCE(a.r, 0) AS DOUBLE) AS Revenue, CAST(COALESCE(b.br, 0) AS DOUBLE) AS BudgetRevenue,
       CAST(COALESCE(a.r, 0) - COALESCE(b.br, 0) AS DOUBLE) AS VarToBudget,
       CASE WHEN COALESCE(b.br, 0) = 0 THEN NULL ELSE CAST(COALESCE(a.r, 0) - COALESCE(b.br, 0) AS DOUBLE) / CAST(b.br AS DOUBLE) END AS VarPct
FROM months LEFT JOIN a ON a.k = months.k LEFT JOIN b ON b.k = months.k
