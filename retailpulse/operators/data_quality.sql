-- data_quality: share of null cells per table after parsing and derived columns.
SELECT 'dim_date' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DateKey) + COUNT(*) - COUNT(Date) + COUNT(*) - COUNT(Year) + COUNT(*) - COUNT(Month) + COUNT(*) - COUNT(MonthIdx) + COUNT(*) - COUNT(DateKeyMonth)) / (COUNT(*) * 6), 2) END AS NullPct
FROM (SELECT *, year(Date) * 10000 + month(Date) * 100 + 1 AS DateKeyMonth FROM dim_date) AS x
UNION ALL
SELECT 'dim_geo' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(GeoID) + COUNT(*) - COUNT(Region) + COUNT(*) - COUNT(Country) + COUNT(*) - COUNT(CountryCode)) / (COUNT(*) * 4), 2) END AS NullPct
FROM dim_geo AS x
UNION ALL
SELECT 'dim_channel' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(ChannelID) + COUNT(*) - COUNT(ChannelName) + COUNT(*) - COUNT(Type)) / (COUNT(*) * 3), 2) END AS NullPct
FROM dim_channel AS x
UNION ALL
SELECT 'dim_product' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(ProductID) + COUNT(*) - COUNT(ProductName) + COUNT(*) - COUNT(Category) + COUNT(*) - COUNT(Subcategory) + COUNT(*) - COUNT(BasePrice) + COUNT(*) - COUNT(BaseCost) + COUNT(*) - COUNT(Plan)) / (COUNT(*) * 7), 2) END AS NullPct
FROM dim_product AS x
UNION ALL
SELECT 'dim_customer' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CustomerID) + COUNT(*) - COUNT(Region) + COUNT(*) - COUNT(Country) + COUNT(*) - COUNT(Segment) + COUNT(*) - COUNT(UpdatedAt)) / (COUNT(*) * 5), 2) END AS NullPct
FROM dim_customer AS x
UNION ALL
SELECT 'fact_subscriptions' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SubscriptionID) + COUNT(*) - COUNT(CustomerID) + COUNT(*) - COUNT(ProductID) + COUNT(*) - COUNT(StartDate) + COUNT(*) - COUNT(EndDate)) / (COUNT(*) * 5), 2) END AS NullPct
FROM (SELECT SubscriptionID, CustomerID, ProductID,
        CASE WHEN regexp_full_match(StartDate, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(StartDate, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(StartDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(StartDate, '%Y-%m-%d %H:%M:%S') AS DATE) END AS StartDate,
        CASE WHEN regexp_full_match(EndDate, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(EndDate, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(EndDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(EndDate, '%Y-%m-%d %H:%M:%S') AS DATE) END AS EndDate
    FROM fact_subscriptions) AS x
UNION ALL
SELECT 'fact_sales' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SalesLineID) + COUNT(*) - COUNT(OrderID) + COUNT(*) - COUNT(LineNo) + COUNT(*) - COUNT(DateKey) + COUNT(*) - COUNT(ProductID) + COUNT(*) - COUNT(ChannelID) + COUNT(*) - COUNT(CustomerID) + COUNT(*) - COUNT(Qty) + COUNT(*) - COUNT(UnitPrice) + COUNT(*) - COUNT(Discount) + COUNT(*) - COUNT(Cost) + COUNT(*) - COUNT(IsSubscription) + COUNT(*) - COUNT(IngestedAt) + COUNT(*) - COUNT(Revenue) + COUNT(*) - COUNT(CostAmt)) / (COUNT(*) * 15), 2) END AS NullPct
FROM (SELECT *, Qty * UnitPrice * (1 - Discount) AS Revenue, Qty * Cost AS CostAmt FROM fact_sales) AS x
UNION ALL
SELECT 'fact_web' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DateKey) + COUNT(*) - COUNT(ChannelID) + COUNT(*) - COUNT(CampaignID) + COUNT(*) - COUNT(Sessions) + COUNT(*) - COUNT(Conversions) + COUNT(*) - COUNT(Spend) + COUNT(*) - COUNT(ReportedAt)) / (COUNT(*) * 7), 2) END AS NullPct
FROM fact_web AS x
UNION ALL
SELECT 'fact_budget' AS TableName, CAST(COUNT(*) AS BIGINT) AS RowCount,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DateKey) + COUNT(*) - COUNT(Category) + COUNT(*) - COUNT(ChannelID) + COUNT(*) - COUNT(BudgetRevenue) + COUNT(*) - COUNT(BudgetMRR)) / (COUNT(*) * 5), 2) END AS NullPct
FROM fact_budget AS x
