-- churn_rate_monthly: churn_rate evaluated at every spine month's last day (brute force).
WITH subs AS (
    SELECT SubscriptionID, CustomerID, ProductID,
           CASE WHEN regexp_full_match(StartDate, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(StartDate, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(StartDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(StartDate, '%Y-%m-%d %H:%M:%S') AS DATE)
           END AS StartDate,
           CASE WHEN regexp_full_match(EndDate, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(EndDate, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(EndDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(EndDate, '%Y-%m-%d %H:%M:%S') AS DATE)
           END AS EndDate
    FROM fact_subscriptions
), bounds AS (SELECT MIN(Date) AS lo, MAX(Date) AS hi FROM dim_date),
spine_all AS (
    SELECT CAST(m AS DATE) AS Month
    FROM bounds, unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), CAST(date_trunc('month', hi) AS DATE), INTERVAL 1 MONTH)) AS t(m)
),
spine AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY Month) - 1 AS INTEGER) AS MonthOffset, Month
    FROM spine_all, bounds WHERE last_day(Month) BETWEEN lo AND hi
),
e AS (SELECT Month, last_day(Month) AS AsOf FROM spine),
c AS (
    SELECT e.AsOf,
           COUNT(DISTINCT CASE WHEN subs.StartDate <= e.AsOf AND (subs.EndDate IS NULL OR subs.EndDate >= e.AsOf) THEN subs.CustomerID END) AS a,
           COUNT(DISTINCT CASE WHEN subs.StartDate BETWEEN e.Month AND e.AsOf THEN subs.CustomerID END) AS n,
           COUNT(DISTINCT CASE WHEN subs.EndDate BETWEEN e.Month AND e.AsOf THEN subs.CustomerID END) AS ch
    FROM e, subs GROUP BY e.AsOf)
SELECT e.AsOf, CAST(COALESCE(a, 0) AS BIGINT) AS Active, CAST(COALESCE(n, 0) AS BIGINT) AS New, CAST(COALESCE(ch, 0) AS BIGINT) AS Churned,
       CAST(COALESCE(ch, 0) AS DOUBLE) / GREATEST(COALESCE(a, 0) + COALESCE(ch, 0) - COALESCE(n, 0), 1) AS ChurnRate
FROM e LEFT JOIN c ON c.AsOf = e.AsOf
