-- channel_month_performance: sales joined onto traffic pairs.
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
), w AS (
    SELECT f.DateKey, d.Date, f.ChannelID, c.ChannelName, c.Type, f.CampaignID, f.Sessions, f.Conversions, f.Spend, f.ReportedAt
    FROM fact_web f LEFT JOIN dim_date d ON d.DateKey = f.DateKey LEFT JOIN dim_channel c ON c.ChannelID = f.ChannelID
),
tr AS (SELECT ChannelName, last_day(Date) AS Month, COALESCE(SUM(Sessions), 0) AS se, COALESCE(SUM(Spend), 0) AS sp
       FROM w WHERE Date IS NOT NULL AND ChannelName IS NOT NULL GROUP BY 1, 2),
rv AS (SELECT ChannelName, last_day(Date) AS Month, COALESCE(SUM(Revenue), 0) AS r
       FROM s WHERE Date IS NOT NULL AND ChannelName IS NOT NULL GROUP BY 1, 2),
cmp AS (SELECT tr.ChannelName, tr.Month, rv.r, tr.se, tr.sp FROM rv RIGHT JOIN tr ON tr.ChannelName = rv.ChannelName AND tr.Month = rv.Month)
SELECT ChannelName, Month, CAST(r AS DOUBLE) AS Revenue, CAST(se AS BIGINT) AS Sessions, CAST(sp AS DOUBLE) AS Spend,
       CASE WHEN se = 0 THEN NULL ELSE CAST(r AS DOUBLE) / se END AS RevenuePerSession,
       CASE WHEN sp = 0 THEN NULL ELSE CAST(r AS DOUBLE) / CAST(sp AS DOUBLE) END AS ROAS
FROM cmp
