-- customer_360: every customer of the three tables with current attributes, sales and running subscriptions.
WITH subs AS (
    SELECT SubscriptionID, CustomerID, ProductID,
           CASE WHEN regexp_full_match(StartDate, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(StartDate, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(StartDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(StartDate, '%Y-%m-%d %H:%M:%S') AS DATE)
           END AS StartDate,
           CASE WHEN regexp_full_match(EndDate, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(EndDate, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(EndDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(EndDate, '%Y-%m-%d %H:%M:%S') AS DATE)
           END AS EndDate
    FROM fact_subscriptions
),
l AS (SELECT DISTINCT ON (SalesLineID) * FROM fact_sales),
s AS (SELECT l.CustomerID, MIN(d.Date) AS a, MAX(d.Date) AS z, COUNT(DISTINCT l.OrderID) AS o,
             SUM(l.Qty * l.UnitPrice * (1 - l.Discount)) AS r, SUM(l.Qty * l.Cost) AS c
      FROM l JOIN dim_date d ON d.DateKey = l.DateKey GROUP BY 1),
v AS (SELECT * FROM dim_customer QUALIFY ROW_NUMBER() OVER (PARTITION BY CustomerID
        ORDER BY UpdatedAt DESC NULLS LAST, Country DESC NULLS LAST, Segment DESC NULLS LAST, Region DESC NULLS LAST) = 1),
n AS (SELECT CustomerID, COUNT(*) AS n FROM subs
      WHERE StartDate <= DATE '2025-06-15' AND (EndDate IS NULL OR EndDate >= DATE '2025-06-15') GROUP BY 1),
k AS (SELECT CustomerID FROM dim_customer UNION SELECT CustomerID FROM fact_sales UNION SELECT CustomerID FROM fact_subscriptions)
SELECT k.CustomerID, v.Country, v.Segment, s.a AS FirstOrder, s.z AS LastOrder, COALESCE(s.o, 0) AS Orders,
       CAST(COALESCE(s.r, 0) AS DOUBLE) AS Revenue, CAST(COALESCE(s.r, 0) - COALESCE(s.c, 0) AS DOUBLE) AS GrossMargin,
       COALESCE(n.n, 0) AS ActiveSubscriptions
FROM k LEFT JOIN v USING (CustomerID) LEFT JOIN s USING (CustomerID) LEFT JOIN n USING (CustomerID)
WHERE k.CustomerID IS NOT NULL
