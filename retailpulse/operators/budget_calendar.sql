-- budget_calendar: each budget row once per calendar day of its month.
WITH d AS (SELECT Date, year(Date) * 10000 + month(Date) * 100 + 1 AS DateKeyMonth FROM dim_date)
SELECT b.DateKey, b.Category, b.ChannelID, CAST(b.BudgetRevenue AS DOUBLE) AS BudgetRevenue, CAST(d.DateKeyMonth AS INTEGER) AS DateKeyMonth,
       d.Date, strftime(d.Date, '%Y-%m') AS MonthLabel
FROM fact_budget b LEFT JOIN d ON d.DateKeyMonth = b.DateKey
