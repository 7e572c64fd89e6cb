-- duplicate_rows_report: repeated rows and distinct first-column values per table.
SELECT 'dim_date' AS TableName, CAST((SELECT COUNT(*) FROM dim_date) AS BIGINT) AS RowCount, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_date)) AS BIGINT) AS DistinctRows,
       CAST((SELECT COUNT(*) FROM dim_date) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_date)) AS BIGINT) AS RepeatedRows, CAST((SELECT COUNT(DISTINCT DateKey) FROM dim_date) AS BIGINT) AS DistinctKeys
UNION ALL
SELECT 'dim_geo' AS TableName, CAST((SELECT COUNT(*) FROM dim_geo) AS BIGINT) AS RowCount, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_geo)) AS BIGINT) AS DistinctRows,
       CAST((SELECT COUNT(*) FROM dim_geo) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_geo)) AS BIGINT) AS RepeatedRows, CAST((SELECT COUNT(DISTINCT GeoID) FROM dim_geo) AS BIGINT) AS DistinctKeys
UNION ALL
SELECT 'dim_channel' AS TableName, CAST((SELECT COUNT(*) FROM dim_channel) AS BIGINT) AS RowCount, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_channel)) AS BIGINT) AS DistinctRows,
       CAST((SELECT COUNT(*) FROM dim_channel) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_channel)) AS BIGINT) AS RepeatedRows, CAST((SELECT COUNT(DISTINCT ChannelID) FROM dim_channel) AS BIGINT) AS DistinctKeys
UNION ALL
SELECT 'dim_product' AS TableName, CAST((SELECT COUNT(*) FROM dim_product) AS BIGINT) AS RowCount, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_product)) AS BIGINT) AS DistinctRows,
       CAST((SELECT COUNT(*) FROM dim_product) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_product)) AS BIGINT) AS RepeatedRows, CAST((SELECT COUNT(DISTINCT ProductID) FROM dim_product) AS BIGINT) AS DistinctKeys
UNION ALL
SELECT 'dim_customer' AS TableName, CAST((SELECT COUNT(*) FROM dim_customer) AS BIGINT) AS RowCount, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_customer)) AS BIGINT) AS DistinctRows,
       CAST((SELECT COUNT(*) FROM dim_customer) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_customer)) AS BIGINT) AS RepeatedRows, CAST((SELECT COUNT(DISTINCT CustomerID) FROM dim_customer) AS BIGINT) AS DistinctKeys
UNION ALL
SELECT 'fact_subscriptions' AS TableName, CAST((SELECT COUNT(*) FROM fact_subscriptions) AS BIGINT) AS RowCount, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_subscriptions)) AS BIGINT) AS DistinctRows,
       CAST((SELECT COUNT(*) FROM fact_subscriptions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_subscriptions)) AS BIGINT) AS RepeatedRows, CAST((SELECT COUNT(DISTINCT SubscriptionID) FROM fact_subscriptions) AS BIGINT) AS DistinctKeys
UNION ALL
SELECT 'fact_sales' AS TableName, CAST((SELECT COUNT(*) FROM fact_sales) AS BIGINT) AS RowCount, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_sales)) AS BIGINT) AS DistinctRows,
       CAST((SELECT COUNT(*) FROM fact_sales) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_sales)) AS BIGINT) AS RepeatedRows, CAST((SELECT COUNT(DISTINCT SalesLineID) FROM fact_sales) AS BIGINT) AS DistinctKeys
UNION ALL
SELECT 'fact_web' AS TableName, CAST((SELECT COUNT(*) FROM fact_web) AS BIGINT) AS RowCount, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_web)) AS BIGINT) AS DistinctRows,
       CAST((SELECT COUNT(*) FROM fact_web) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_web)) AS BIGINT) AS RepeatedRows, CAST((SELECT COUNT(DISTINCT DateKey) FROM fact_web) AS BIGINT) AS DistinctKeys
UNION ALL
SELECT 'fact_budget' AS TableName, CAST((SELECT COUNT(*) FROM fact_budget) AS BIGINT) AS RowCount, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_budget)) AS BIGINT) AS DistinctRows,
       CAST((SELECT COUNT(*) FROM fact_budget) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_budget)) AS BIGINT) AS RepeatedRows, CAST((SELECT COUNT(DISTINCT DateKey) FROM fact_budget) AS BIGINT) AS DistinctKeys
