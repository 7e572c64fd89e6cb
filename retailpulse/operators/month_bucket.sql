-- month_bucket: the DateKey read as a day and its month.
WITH d AS (SELECT SalesLineID, DateKey, CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS Day FROM fact_sales)
SELECT SalesLineID, DateKey, Day, CAST(date_trunc('month', Day) AS DATE) AS MonthStart, last_day(Day) AS MonthEnd,
       strftime(Day, '%Y-%m') AS MonthLabel
FROM d
