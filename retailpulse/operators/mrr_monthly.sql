-- mrr_monthly: gap-free monthly series from the first to the last month with rows.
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
m AS (SELECT CAST(date_trunc('month', Date) AS DATE) AS ms, SUM(Revenue) AS v
      FROM s WHERE Date IS NOT NULL AND IsSubscription = 1 GROUP BY 1),
g AS (SELECT CAST(x AS DATE) AS ms FROM (SELECT MIN(ms) lo, MAX(ms) hi FROM m) b,
      unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS t(x))
SELECT last_day(g.ms) AS Month, CAST(COALESCE(m.v, 0) AS DOUBLE) AS MRR
FROM g LEFT JOIN m ON m.ms = g.ms
