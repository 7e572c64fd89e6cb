-- budget_key_cast: the budget with an integer month key.
SELECT CAST(DateKey AS INTEGER) AS DateKey, Category, ChannelID, CAST(BudgetRevenue AS DOUBLE) AS BudgetRevenue, CAST(BudgetMRR AS DOUBLE) AS BudgetMRR
FROM fact_budget
