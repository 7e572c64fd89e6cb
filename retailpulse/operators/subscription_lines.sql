-- subscription_lines: lines flagged as subscription charges.
SELECT SalesLineID, ProductID FROM fact_sales WHERE IsSubscription = 1
