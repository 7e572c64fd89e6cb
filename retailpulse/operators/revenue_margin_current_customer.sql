-- revenue_margin_current_customer: each line once, with the customer's latest version.
WITH cur AS (
    SELECT CustomerID, Country, Segment FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID
            ORDER BY UpdatedAt DESC NULLS LAST, Country DESC NULLS LAST, Segment DESC NULLS LAST, Region DESC NULLS LAST) AS rk
        FROM dim_customer) WHERE rk = 1),
s AS (
    SELECT d.Date, f.Qty * f.UnitPrice * (1 - f.Discount) AS Revenue, f.Qty * f.Cost AS CostAmt
    FROM fact_sales f JOIN dim_date d ON d.DateKey = f.DateKey LEFT JOIN cur ON cur.CustomerID = f.CustomerID),
t AS (SELECT COALESCE(SUM(Revenue), 0) AS r, COALESCE(SUM(CostAmt), 0) AS c FROM s)
SELECT CAST(r AS DOUBLE) AS Revenue, CAST(c AS DOUBLE) AS Cost, CAST(r - c AS DOUBLE) AS GrossMargin,
       CASE WHEN r = 0 THEN 0.0 ELSE CAST(r - c AS DOUBLE) / CAST(r AS DOUBLE) END AS GrossMarginPct
FROM t
