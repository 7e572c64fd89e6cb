-- star_load: stored row count of each table.
SELECT 'dim_date' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount FROM dim_date
UNION ALL SELECT 'dim_geo' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount FROM dim_geo
UNION ALL SELECT 'dim_channel' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount FROM dim_channel
UNION ALL SELECT 'dim_product' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount FROM dim_product
UNION ALL SELECT 'dim_customer' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount FROM dim_customer
UNION ALL SELECT 'fact_subscriptions' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount FROM fact_subscriptions
UNION ALL SELECT 'fact_sales' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount FROM fact_sales
UNION ALL SELECT 'fact_web' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount FROM fact_web
UNION ALL SELECT 'fact_budget' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount FROM fact_budget
