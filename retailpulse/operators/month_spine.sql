-- month_spine: months ending within the calendar, numbered from 0.
WITH bounds AS (SELECT MIN(Date) AS lo, MAX(Date) AS hi FROM dim_date),
spine_all AS (
    SELECT CAST(m AS DATE) AS Month
    FROM bounds, unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), CAST(date_trunc('month', hi) AS DATE), INTERVAL 1 MONTH)) AS t(m)
),
spine AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY Month) - 1 AS INTEGER) AS MonthOffset, Month
    FROM spine_all, bounds WHERE last_day(Month) BETWEEN lo AND hi
)
SELECT MonthOffset, Month FROM spine
