-- budget_mrr_variance: subscription revenue per month against the budgeted MRR.
WITH s AS (
    SELECT d.Date, f.IsSubscription, f.Qty * f.UnitPrice * (1 - f.Discount) AS Revenue
    FROM fact_sales f
    LEFT JOIN dim_date d ON d.DateKey = f.DateKey
    LEFT JOIN dim_customer cu ON cu.CustomerID = f.CustomerID
),
months AS (SELECT DISTINCT CAST(date_trunc('month', Date) AS DATE) AS ms FROM dim_date),
a AS (SELECT CAST(date_trunc('month', Date) AS DATE) AS ms, SUM(Revenue) AS r FROM s WHERE Date IS NOT NULL AND IsSubscription = 1 GROUP BY 1),
b AS (SELECT DateKey, SUM(BudgetMRR) AS bm FROM fact_budget GROUP BY DateKey)
SELECT months.ms AS Month, CAST(COALESCE(a.r, 0) AS DOUBLE) AS MRR, CAST(COALESCE(b.bm, 0) AS DOUBLE) AS BudgetMRR,
       CAST(COALESCE(a.r, 0) - COALESCE(b.bm, 0) AS DOUBLE) AS VarToBudget,
       CASE WHEN COALESCE(b.bm, 0) = 0 THEN NULL ELSE CAST(COALESCE(a.r, 0) - COALESCE(b.bm, 0) AS DOUBLE) / CAST(b.bm AS DOUBLE) END AS VarPct
FROM months LEFT JOIN a ON a.ms = months.ms
LEFT JOIN b ON b.DateKey = year(months.ms) * 10000 + month(months.ms) * 100 + 1
