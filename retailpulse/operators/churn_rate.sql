-- churn_rate: counts and rate as of 2025-06-15.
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
a AS (SELECT COUNT(DISTINCT CustomerID) AS n FROM subs WHERE StartDate <= DATE '2025-06-15' AND (EndDate IS NULL OR EndDate >= DATE '2025-06-15')),
nw AS (SELECT COUNT(DISTINCT CustomerID) AS n FROM subs WHERE StartDate BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
ch AS (SELECT COUNT(DISTINCT CustomerID) AS n FROM subs WHERE EndDate BETWEEN DATE '2025-06-01' AND DATE '2025-06-30')
SELECT CAST(a.n AS BIGINT) AS Active, CAST(nw.n AS BIGINT) AS New, CAST(ch.n AS BIGINT) AS Churned,
       CAST(ch.n AS DOUBLE) / GREATEST(a.n + ch.n - nw.n, 1) AS ChurnRate
FROM a, nw, ch
