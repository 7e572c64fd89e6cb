-- active_subscribers: distinct customers active on 2025-06-15.
WITH subs AS (
    SELECT SubscriptionID, CustomerID, ProductID,
           CASE WHEN regexp_full_match(StartDate, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(StartDate, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(StartDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(StartDate, '%Y-%m-%d %H:%M:%S') AS DATE)
           END AS StartDate,
           CASE WHEN regexp_full_match(EndDate, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(EndDate, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(EndDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(EndDate, '%Y-%m-%d %H:%M:%S') AS DATE)
           END AS EndDate
    FROM fact_subscriptions
)
SELECT CAST(COUNT(DISTINCT CustomerID) AS BIGINT) AS Active FROM subs
WHERE StartDate <= DATE '2025-06-15' AND (EndDate IS NULL OR EndDate >= DATE '2025-06-15')
