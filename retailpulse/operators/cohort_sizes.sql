-- cohort_sizes: subscription rows per start month.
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
SELECT CAST(date_trunc('month', StartDate) AS DATE) AS Cohort, CAST(COUNT(*) AS BIGINT) AS CohortSize
FROM subs WHERE StartDate IS NOT NULL GROUP BY 1
