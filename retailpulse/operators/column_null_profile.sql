-- column_null_profile: null and empty-text counts per stored column.
SELECT 'dim_date' AS TableName, 'DateKey' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(DateKey) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(DateKey)) / COUNT(*) END AS NullPct FROM dim_date
UNION ALL
SELECT 'dim_date' AS TableName, 'Date' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Date) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Date)) / COUNT(*) END AS NullPct FROM dim_date
UNION ALL
SELECT 'dim_date' AS TableName, 'Year' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Year) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Year)) / COUNT(*) END AS NullPct FROM dim_date
UNION ALL
SELECT 'dim_date' AS TableName, 'Month' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Month) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Month)) / COUNT(*) END AS NullPct FROM dim_date
UNION ALL
SELECT 'dim_date' AS TableName, 'MonthIdx' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(MonthIdx) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(MonthIdx)) / COUNT(*) END AS NullPct FROM dim_date
UNION ALL
SELECT 'dim_geo' AS TableName, 'GeoID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(GeoID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(GeoID)) / COUNT(*) END AS NullPct FROM dim_geo
UNION ALL
SELECT 'dim_geo' AS TableName, 'Region' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Region) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE Region = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Region)) / COUNT(*) END AS NullPct FROM dim_geo
UNION ALL
SELECT 'dim_geo' AS TableName, 'Country' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Country) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE Country = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Country)) / COUNT(*) END AS NullPct FROM dim_geo
UNION ALL
SELECT 'dim_geo' AS TableName, 'CountryCode' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(CountryCode) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE CountryCode = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(CountryCode)) / COUNT(*) END AS NullPct FROM dim_geo
UNION ALL
SELECT 'dim_channel' AS TableName, 'ChannelID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(ChannelID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(ChannelID)) / COUNT(*) END AS NullPct FROM dim_channel
UNION ALL
SELECT 'dim_channel' AS TableName, 'ChannelName' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(ChannelName) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE ChannelName = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(ChannelName)) / COUNT(*) END AS NullPct FROM dim_channel
UNION ALL
SELECT 'dim_channel' AS TableName, 'Type' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Type) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE Type = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Type)) / COUNT(*) END AS NullPct FROM dim_channel
UNION ALL
SELECT 'dim_product' AS TableName, 'ProductID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(ProductID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(ProductID)) / COUNT(*) END AS NullPct FROM dim_product
UNION ALL
SELECT 'dim_product' AS TableName, 'ProductName' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(ProductName) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE ProductName = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(ProductName)) / COUNT(*) END AS NullPct FROM dim_product
UNION ALL
SELECT 'dim_product' AS TableName, 'Category' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Category) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE Category = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Category)) / COUNT(*) END AS NullPct FROM dim_product
UNION ALL
SELECT 'dim_product' AS TableName, 'Subcategory' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Subcategory) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE Subcategory = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Subcategory)) / COUNT(*) END AS NullPct FROM dim_product
UNION ALL
SELECT 'dim_product' AS TableName, 'BasePrice' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(BasePrice) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(BasePrice)) / COUNT(*) END AS NullPct FROM dim_product
UNION ALL
SELECT 'dim_product' AS TableName, 'BaseCost' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(BaseCost) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(BaseCost)) / COUNT(*) END AS NullPct FROM dim_product
UNION ALL
SELECT 'dim_product' AS TableName, 'Plan' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Plan) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE Plan = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Plan)) / COUNT(*) END AS NullPct FROM dim_product
UNION ALL
SELECT 'dim_customer' AS TableName, 'CustomerID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(CustomerID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(CustomerID)) / COUNT(*) END AS NullPct FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS TableName, 'Region' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Region) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE Region = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Region)) / COUNT(*) END AS NullPct FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS TableName, 'Country' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Country) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE Country = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Country)) / COUNT(*) END AS NullPct FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS TableName, 'Segment' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Segment) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE Segment = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Segment)) / COUNT(*) END AS NullPct FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS TableName, 'UpdatedAt' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(UpdatedAt) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(UpdatedAt)) / COUNT(*) END AS NullPct FROM dim_customer
UNION ALL
SELECT 'fact_subscriptions' AS TableName, 'SubscriptionID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(SubscriptionID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(SubscriptionID)) / COUNT(*) END AS NullPct FROM fact_subscriptions
UNION ALL
SELECT 'fact_subscriptions' AS TableName, 'CustomerID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(CustomerID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(CustomerID)) / COUNT(*) END AS NullPct FROM fact_subscriptions
UNION ALL
SELECT 'fact_subscriptions' AS TableName, 'ProductID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(ProductID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(ProductID)) / COUNT(*) END AS NullPct FROM fact_subscriptions
UNION ALL
SELECT 'fact_subscriptions' AS TableName, 'StartDate' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(StartDate) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE StartDate = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(StartDate)) / COUNT(*) END AS NullPct FROM fact_subscriptions
UNION ALL
SELECT 'fact_subscriptions' AS TableName, 'EndDate' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(EndDate) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE EndDate = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(EndDate)) / COUNT(*) END AS NullPct FROM fact_subscriptions
UNION ALL
SELECT 'fact_sales' AS TableName, 'SalesLineID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(SalesLineID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(SalesLineID)) / COUNT(*) END AS NullPct FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS TableName, 'OrderID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(OrderID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(OrderID)) / COUNT(*) END AS NullPct FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS TableName, 'LineNo' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(LineNo) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(LineNo)) / COUNT(*) END AS NullPct FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS TableName, 'DateKey' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(DateKey) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(DateKey)) / COUNT(*) END AS NullPct FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS TableName, 'ProductID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(ProductID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(ProductID)) / COUNT(*) END AS NullPct FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS TableName, 'ChannelID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(ChannelID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(ChannelID)) / COUNT(*) END AS NullPct FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS TableName, 'CustomerID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(CustomerID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(CustomerID)) / COUNT(*) END AS NullPct FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS TableName, 'Qty' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Qty) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Qty)) / COUNT(*) END AS NullPct FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS TableName, 'UnitPrice' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(UnitPrice) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(UnitPrice)) / COUNT(*) END AS NullPct FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS TableName, 'Discount' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Discount) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Discount)) / COUNT(*) END AS NullPct FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS TableName, 'Cost' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Cost) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Cost)) / COUNT(*) END AS NullPct FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS TableName, 'IsSubscription' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(IsSubscription) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(IsSubscription)) / COUNT(*) END AS NullPct FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS TableName, 'IngestedAt' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(IngestedAt) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(IngestedAt)) / COUNT(*) END AS NullPct FROM fact_sales
UNION ALL
SELECT 'fact_web' AS TableName, 'DateKey' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(DateKey) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(DateKey)) / COUNT(*) END AS NullPct FROM fact_web
UNION ALL
SELECT 'fact_web' AS TableName, 'ChannelID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(ChannelID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(ChannelID)) / COUNT(*) END AS NullPct FROM fact_web
UNION ALL
SELECT 'fact_web' AS TableName, 'CampaignID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(CampaignID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(CampaignID)) / COUNT(*) END AS NullPct FROM fact_web
UNION ALL
SELECT 'fact_web' AS TableName, 'Sessions' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Sessions) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Sessions)) / COUNT(*) END AS NullPct FROM fact_web
UNION ALL
SELECT 'fact_web' AS TableName, 'Conversions' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Conversions) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Conversions)) / COUNT(*) END AS NullPct FROM fact_web
UNION ALL
SELECT 'fact_web' AS TableName, 'Spend' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Spend) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Spend)) / COUNT(*) END AS NullPct FROM fact_web
UNION ALL
SELECT 'fact_web' AS TableName, 'ReportedAt' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(ReportedAt) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(ReportedAt)) / COUNT(*) END AS NullPct FROM fact_web
UNION ALL
SELECT 'fact_budget' AS TableName, 'DateKey' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(DateKey) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(DateKey)) / COUNT(*) END AS NullPct FROM fact_budget
UNION ALL
SELECT 'fact_budget' AS TableName, 'Category' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(Category) AS BIGINT) AS NullCount, CAST(COUNT(*) FILTER (WHERE Category = '') AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(Category)) / COUNT(*) END AS NullPct FROM fact_budget
UNION ALL
SELECT 'fact_budget' AS TableName, 'ChannelID' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(ChannelID) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(ChannelID)) / COUNT(*) END AS NullPct FROM fact_budget
UNION ALL
SELECT 'fact_budget' AS TableName, 'BudgetRevenue' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(BudgetRevenue) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(BudgetRevenue)) / COUNT(*) END AS NullPct FROM fact_budget
UNION ALL
SELECT 'fact_budget' AS TableName, 'BudgetMRR' AS ColumnName, CAST(COUNT(*) AS BIGINT) AS RowCount, CAST(COUNT(*) - COUNT(BudgetMRR) AS BIGINT) AS NullCount, CAST(0 AS BIGINT) AS EmptyText, CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (COUNT(*) - COUNT(BudgetMRR)) / COUNT(*) END AS NullPct FROM fact_budget
