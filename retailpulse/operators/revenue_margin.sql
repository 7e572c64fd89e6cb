-- revenue_margin: totals over lines with a calendar date (line x customer version).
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
t AS (SELECT COALESCE(SUM(Revenue), 0) AS r, COALESCE(SUM(CostAmt), 0) AS c FROM s WHERE Date IS NOT NULL)
SELECT CAST(r AS DOUBLE) AS Revenue, CAST(c AS DOUBLE) AS Cost, CAST(r - c AS DOUBLE) AS GrossMargin,
       CASE WHEN r = 0 THEN 0.0 ELSE CAST(r - c AS DOUBLE) / CAST(r AS DOUBLE) END AS GrossMarginPct
FROM t
