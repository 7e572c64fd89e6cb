-- revenue_margin_delivered_once: distinct stored lines, each once per customer version.
WITH f AS (SELECT DISTINCT * FROM fact_sales),
s AS (
    SELECT f.Qty * f.UnitPrice * (1 - f.Discount) AS Revenue, f.Qty * f.Cost AS CostAmt
    FROM f JOIN dim_date d ON d.DateKey = f.DateKey LEFT JOIN dim_customer cu ON cu.CustomerID = f.CustomerID),
t AS (SELECT COALESCE(SUM(Revenue), 0) AS r, COALESCE(SUM(CostAmt), 0) AS c FROM s)
SELECT CAST(r AS DOUBLE) AS Revenue, CAST(c AS DOUBLE) AS Cost, CAST(r - c AS DOUBLE) AS GrossMargin,
       CASE WHEN r = 0 THEN 0.0 ELSE CAST(r - c AS DOUBLE) / CAST(r AS DOUBLE) END AS GrossMarginPct
FROM t
