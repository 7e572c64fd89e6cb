-- budget_enriched: budget rows with their channel name.
SELECT b.DateKey, b.Category, b.ChannelID, c.ChannelName, CAST(b.BudgetRevenue AS DOUBLE) AS BudgetRevenue, CAST(b.BudgetMRR AS DOUBLE) AS BudgetMRR
FROM fact_budget b LEFT JOIN dim_channel c ON c.ChannelID = b.ChannelID
