-- budget_load_check: flagged budget cells.
WITH cells AS (SELECT DateKey, Category, ChannelID, COUNT(*) AS n, MAX(CASE WHEN BudgetRevenue IS NULL THEN 1 ELSE 0 END) AS nul
               FROM fact_budget GROUP BY 1, 2, 3),
f AS (
    SELECT DateKey, Category, ChannelID, CAST(n AS BIGINT) AS Rows,
           DateKey NOT IN (SELECT DISTINCT year(Date) * 10000 + month(Date) * 100 + 1 FROM dim_date) AS BadMonth,
           Category NOT IN (SELECT DISTINCT Category FROM dim_product WHERE Category IS NOT NULL) AS UnknownCategory,
           ChannelID NOT IN (SELECT ChannelID FROM dim_channel WHERE ChannelID IS NOT NULL) AS UnknownChannel,
           nul = 1 AS NullBudget, n > 1 AS Repeated
    FROM cells)
SELECT * FROM f WHERE BadMonth OR UnknownCategory OR UnknownChannel OR NullBudget OR Repeated
