-- table_freshness: latest calendar day found in each table, and latest arrival where the table records one.
SELECT 'dim_date' AS TableName, MAX(Date) AS LatestDay, NULL::TIMESTAMP AS LatestArrival FROM dim_date
UNION ALL SELECT 'dim_geo', NULL, NULL
UNION ALL SELECT 'dim_channel', NULL, NULL
UNION ALL SELECT 'dim_product', NULL, NULL
UNION ALL SELECT 'dim_customer', NULL, MAX(UpdatedAt) FROM dim_customer
UNION ALL SELECT 'fact_subscriptions', MAX(TRY_CAST(left(StartDate, 10) AS DATE)), NULL FROM fact_subscriptions
UNION ALL SELECT 'fact_sales', (SELECT MAX(Date) FROM dim_date WHERE DateKey IN (SELECT DateKey FROM fact_sales)), MAX(IngestedAt) FROM fact_sales
UNION ALL SELECT 'fact_web', (SELECT MAX(Date) FROM dim_date WHERE DateKey IN (SELECT DateKey FROM fact_web)), MAX(ReportedAt) FROM fact_web
UNION ALL SELECT 'fact_budget', (SELECT MAX(Date) FROM dim_date WHERE DateKey IN (SELECT DateKey FROM fact_budget)), NULL
