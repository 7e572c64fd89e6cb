-- kpi_by_filter_value: revenue and margin for each single filter value.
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
d AS (SELECT DISTINCT 'Channel' AS Dimension, ChannelName AS Value FROM dim_channel WHERE ChannelName IS NOT NULL
      UNION SELECT DISTINCT 'Country', Country FROM dim_customer WHERE Country IS NOT NULL
      UNION SELECT DISTINCT 'Segment', Segment FROM dim_customer WHERE Segment IS NOT NULL),
v AS (SELECT 'Channel' AS Dimension, ChannelName AS Value, SUM(Revenue) AS r, SUM(CostAmt) AS c FROM s WHERE Date IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'Country', Country, SUM(Revenue), SUM(CostAmt) FROM s WHERE Date IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'Segment', Segment, SUM(Revenue), SUM(CostAmt) FROM s WHERE Date IS NOT NULL GROUP BY 2)
SELECT d.Dimension, d.Value, CAST(COALESCE(v.r, 0) AS DOUBLE) AS Revenue, CAST(COALESCE(v.c, 0) AS DOUBLE) AS Cost,
       CASE WHEN COALESCE(v.r, 0) = 0 THEN 0.0 ELSE CAST(COALESCE(v.r, 0) - COALESCE(v.c, 0) AS DOUBLE) / CAST(v.r AS DOUBLE) END AS GrossMarginPct
FROM d LEFT JOIN v ON v.Dimension = d.Dimension AND v.Value = d.Value
