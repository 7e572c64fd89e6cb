-- what_if_discount_sweep: every line repriced at each of the 41 steps (brute force).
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
x AS (SELECT CAST(i AS DECIMAL(10,4)) * CAST(0.005 AS DECIMAL(10,4)) AS e FROM range(41) t(i)),
p AS (SELECT x.e,
             CASE WHEN x.e = 0 THEN s.Revenue
                  ELSE s.Qty * s.UnitPrice * CASE WHEN 1 - (s.Discount + x.e) < 0 THEN 0 ELSE 1 - (s.Discount + x.e) END END AS rv,
             s.CostAmt
      FROM s, x WHERE s.Date IS NOT NULL),
t AS (SELECT e, COALESCE(SUM(rv), 0) AS r, COALESCE(SUM(CostAmt), 0) AS c FROM p GROUP BY e)
SELECT CAST(x.e AS DOUBLE) AS ExtraDiscount, CAST(COALESCE(t.r, 0) AS DOUBLE) AS Revenue, CAST(COALESCE(t.c, 0) AS DOUBLE) AS Cost,
       CASE WHEN COALESCE(t.r, 0) = 0 THEN 0.0 ELSE CAST(t.r - t.c AS DOUBLE) / CAST(t.r AS DOUBLE) END AS GrossMarginPct
FROM x LEFT JOIN t ON t.e = x.e
