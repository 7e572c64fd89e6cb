-- sales_quarantine: the first failing check of each stored line.
SELECT SalesLineID,
       CASE WHEN DateKey IS NULL OR DateKey NOT IN (SELECT DateKey FROM dim_date) THEN 'date'
            WHEN ProductID IS NULL OR ProductID NOT IN (SELECT ProductID FROM dim_product WHERE ProductID IS NOT NULL) THEN 'product'
            WHEN ChannelID IS NULL OR ChannelID NOT IN (SELECT ChannelID FROM dim_channel WHERE ChannelID IS NOT NULL) THEN 'channel'
            WHEN CustomerID IS NULL OR CustomerID NOT IN (SELECT CustomerID FROM dim_customer WHERE CustomerID IS NOT NULL) THEN 'customer'
            WHEN Qty IS NULL OR UnitPrice IS NULL OR Discount IS NULL OR Cost IS NULL OR Discount < 0 OR Discount > 1 THEN 'measure'
       END AS Reason
FROM fact_sales
WHERE Reason IS NOT NULL
