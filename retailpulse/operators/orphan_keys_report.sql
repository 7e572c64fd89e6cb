-- orphan_keys_report: fact keys matching no dimension row.
SELECT 'fact_sales' AS TableName, 'DateKey' AS ColumnName, CAST(DateKey AS BIGINT) AS Value, CAST(COUNT(*) AS BIGINT) AS Rows FROM fact_sales WHERE DateKey IS NOT NULL AND DateKey NOT IN (SELECT DateKey FROM dim_date WHERE DateKey IS NOT NULL) GROUP BY DateKey
UNION ALL
SELECT 'fact_sales' AS TableName, 'ProductID' AS ColumnName, CAST(ProductID AS BIGINT) AS Value, CAST(COUNT(*) AS BIGINT) AS Rows FROM fact_sales WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM dim_product WHERE ProductID IS NOT NULL) GROUP BY ProductID
UNION ALL
SELECT 'fact_sales' AS TableName, 'ChannelID' AS ColumnName, CAST(ChannelID AS BIGINT) AS Value, CAST(COUNT(*) AS BIGINT) AS Rows FROM fact_sales WHERE ChannelID IS NOT NULL AND ChannelID NOT IN (SELECT ChannelID FROM dim_channel WHERE ChannelID IS NOT NULL) GROUP BY ChannelID
UNION ALL
SELECT 'fact_sales' AS TableName, 'CustomerID' AS ColumnName, CAST(CustomerID AS BIGINT) AS Value, CAST(COUNT(*) AS BIGINT) AS Rows FROM fact_sales WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM dim_customer WHERE CustomerID IS NOT NULL) GROUP BY CustomerID
UNION ALL
SELECT 'fact_web' AS TableName, 'DateKey' AS ColumnName, CAST(DateKey AS BIGINT) AS Value, CAST(COUNT(*) AS BIGINT) AS Rows FROM fact_web WHERE DateKey IS NOT NULL AND DateKey NOT IN (SELECT DateKey FROM dim_date WHERE DateKey IS NOT NULL) GROUP BY DateKey
UNION ALL
SELECT 'fact_web' AS TableName, 'ChannelID' AS ColumnName, CAST(ChannelID AS BIGINT) AS Value, CAST(COUNT(*) AS BIGINT) AS Rows FROM fact_web WHERE ChannelID IS NOT NULL AND ChannelID NOT IN (SELECT ChannelID FROM dim_channel WHERE ChannelID IS NOT NULL) GROUP BY ChannelID
UNION ALL
SELECT 'fact_budget' AS TableName, 'DateKey' AS ColumnName, CAST(DateKey AS BIGINT) AS Value, CAST(COUNT(*) AS BIGINT) AS Rows FROM fact_budget WHERE DateKey IS NOT NULL AND DateKey NOT IN (SELECT DateKey FROM dim_date WHERE DateKey IS NOT NULL) GROUP BY DateKey
UNION ALL
SELECT 'fact_budget' AS TableName, 'ChannelID' AS ColumnName, CAST(ChannelID AS BIGINT) AS Value, CAST(COUNT(*) AS BIGINT) AS Rows FROM fact_budget WHERE ChannelID IS NOT NULL AND ChannelID NOT IN (SELECT ChannelID FROM dim_channel WHERE ChannelID IS NOT NULL) GROUP BY ChannelID
UNION ALL
SELECT 'fact_subscriptions' AS TableName, 'CustomerID' AS ColumnName, CAST(CustomerID AS BIGINT) AS Value, CAST(COUNT(*) AS BIGINT) AS Rows FROM fact_subscriptions WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM dim_customer WHERE CustomerID IS NOT NULL) GROUP BY CustomerID
UNION ALL
SELECT 'fact_subscriptions' AS TableName, 'ProductID' AS ColumnName, CAST(ProductID AS BIGINT) AS Value, CAST(COUNT(*) AS BIGINT) AS Rows FROM fact_subscriptions WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM dim_product WHERE ProductID IS NOT NULL) GROUP BY ProductID
