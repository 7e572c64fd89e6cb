-- sales_filter: 2024 lines via Web Shop or Search Ads to customers in Italy or Mexico.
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
SELECT SalesLineID, Date, ChannelName, Country, Segment FROM s
WHERE Date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND ChannelName IN ('Web Shop', 'Search Ads') AND Country IN ('Italy', 'Mexico')
