-- line_revenue: exact net revenue per stored line.
SELECT SalesLineID, CAST(Qty * UnitPrice * (1 - Discount) AS DOUBLE) AS Revenue FROM fact_sales
