-- cohort_age_retention: the cohort triangle.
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
sm AS (SELECT CAST(date_trunc('month', StartDate) AS DATE) AS Cohort, CAST(date_trunc('month', EndDate) AS DATE) AS EndMonth
       FROM subs WHERE StartDate IS NOT NULL),
sizes AS (SELECT Cohort, COUNT(*) AS CohortSize FROM sm GROUP BY Cohort),
ret AS (
    SELECT sizes.Cohort, spine.Month, spine.MonthOffset, sizes.CohortSize,
           (SELECT COUNT(*) FROM sm WHERE sm.Cohort = sizes.Cohort AND sm.Cohort <= spine.Month
                AND (sm.EndMonth IS NULL OR sm.EndMonth >= spine.Month)) AS Retained
    FROM sizes, spine)
SELECT Cohort, CAST(datediff('month', Cohort, Month) AS INTEGER) AS AgeMonths,
       CAST(Retained AS BIGINT) AS Retained, CAST(CohortSize AS BIGINT) AS CohortSize, CAST(Retained AS DOUBLE) / CohortSize AS Retention
FROM ret WHERE Month >= Cohort
