-- sales_mart_build: enriched lines with their order month.
SELECT f.SalesLineID, f.DateKey, d.Date, CAST(date_trunc('month', d.Date) AS DATE) AS Month, f.ProductID, p.Category, p.Subcategory, f.ChannelID, c.ChannelName, f.CustomerID,
       cu.Country, cu.Segment, f.Qty, f.IsSubscription, CAST(f.Qty * f.UnitPrice * (1 - f.Discount) AS DOUBLE) AS Revenue,
       CAST(f.Qty * f.Cost AS DOUBLE) AS CostAmt
FROM fact_sales f
LEFT JOIN dim_date d ON d.DateKey = f.DateKey
LEFT JOIN dim_product p ON p.ProductID = f.ProductID
LEFT JOIN dim_channel c ON c.ChannelID = f.ChannelID
LEFT JOIN dim_customer cu ON cu.CustomerID = f.CustomerID
