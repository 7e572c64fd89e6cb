-- kpi_summary: six headline measures for the default filters, as of 2025-06-15.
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
), subs AS (
    SELECT SubscriptionID, CustomerID, ProductID,
           CASE WHEN regexp_full_match(StartDate, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(StartDate, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(StartDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(StartDate, '%Y-%m-%d %H:%M:%S') AS DATE)
           END AS StartDate,
           CASE WHEN regexp_full_match(EndDate, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(EndDate, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(EndDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(EndDate, '%Y-%m-%d %H:%M:%S') AS DATE)
           END AS EndDate
    FROM fact_subscriptions
),
t AS (SELECT COALESCE(SUM(Revenue), 0) AS r, COALESCE(SUM(CostAmt), 0) AS c FROM s WHERE Date BETWEEN DATE '2022-01-01' AND DATE '2025-06-15'),
m AS (SELECT CAST(date_trunc('month', Date) AS DATE) AS ms, COALESCE(SUM(Revenue), 0) AS v
      FROM s WHERE Date BETWEEN DATE '2022-01-01' AND DATE '2025-06-15' AND IsSubscription = 1 GROUP BY 1),
mrr AS (SELECT COALESCE((SELECT v FROM m ORDER BY ms DESC LIMIT 1), 0) AS v),
a AS (SELECT COUNT(DISTINCT CustomerID) AS n FROM subs WHERE StartDate <= DATE '2025-06-15' AND (EndDate IS NULL OR EndDate >= DATE '2025-06-15')),
nw AS (SELECT COUNT(DISTINCT CustomerID) AS n FROM subs WHERE StartDate BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
ch AS (SELECT COUNT(DISTINCT CustomerID) AS n FROM subs WHERE EndDate BETWEEN DATE '2025-06-01' AND DATE '2025-06-30')
SELECT CAST(t.r AS DOUBLE) AS Revenue,
       CASE WHEN t.r = 0 THEN 0.0 ELSE CAST(t.r - t.c AS DOUBLE) / CAST(t.r AS DOUBLE) END AS GrossMarginPct,
       CAST(mrr.v AS DOUBLE) AS MRR, CAST(12 * mrr.v AS DOUBLE) AS ARR, CAST(a.n AS BIGINT) AS Active,
       CAST(ch.n AS DOUBLE) / GREATEST(a.n + ch.n - nw.n, 1) AS ChurnRate
FROM t, mrr, a, nw, ch
