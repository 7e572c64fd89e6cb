-- mrr_arr_current: MRR of the latest month having subscription lines.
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
m AS (SELECT CAST(date_trunc('month', Date) AS DATE) AS ms, COALESCE(SUM(Revenue), 0) AS v
      FROM s WHERE Date IS NOT NULL AND IsSubscription = 1 GROUP BY 1),
last AS (SELECT COALESCE((SELECT v FROM m ORDER BY ms DESC LIMIT 1), 0) AS v)
SELECT CAST(v AS DOUBLE) AS MRR, CAST(12 * v AS DOUBLE) AS ARR FROM last
