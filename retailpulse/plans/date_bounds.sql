-- date_bounds: the calendar's extent.
SELECT MIN(Date) AS MinDate, MAX(Date) AS MaxDate FROM dim_date
