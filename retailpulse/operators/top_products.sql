-- top_products: 25 best-selling products, ties by smaller ProductID.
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
r AS (SELECT ProductID, COALESCE(SUM(Revenue), 0) AS v FROM s
      WHERE Date IS NOT NULL AND ProductID IS NOT NULL GROUP BY ProductID),
k AS (SELECT ProductID, v, ROW_NUMBER() OVER (ORDER BY v DESC, ProductID) AS rk FROM r)
SELECT CAST(rk AS INTEGER) AS Rank, k.ProductID, p.ProductName, p.Category, p.Subcategory, CAST(v AS DOUBLE) AS Revenue
FROM k LEFT JOIN dim_product p ON p.ProductID = k.ProductID
WHERE rk <= 25
