-- actuals_monthly: revenue at the budget's grain.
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
)
SELECT CAST(year(Date) * 10000 + month(Date) * 100 + 1 AS INTEGER) AS DateKeyMonth, Category, ChannelName,
       CAST(COALESCE(SUM(Revenue), 0) AS DOUBLE) AS Revenue
FROM s WHERE Date IS NOT NULL AND Category IS NOT NULL AND ChannelName IS NOT NULL GROUP BY 1, 2, 3
