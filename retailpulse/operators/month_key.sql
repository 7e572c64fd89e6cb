-- month_key: yyyyMM01 key of each calendar day's month.
SELECT DateKey, Date, CAST(year(Date) * 10000 + month(Date) * 100 + 1 AS INTEGER) AS DateKeyMonth FROM dim_date
