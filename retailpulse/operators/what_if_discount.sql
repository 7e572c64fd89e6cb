-- what_if_discount: five extra discount points, price factor floored at 0.
SELECT SalesLineID, CAST(Qty * UnitPrice * (1 - Discount) AS DOUBLE) AS Revenue,
       CAST(Qty * UnitPrice * CASE WHEN 1 - (Discount + 0.05) < 0 THEN 0 ELSE 1 - (Discount + 0.05) END AS DOUBLE) AS RevenueAdj
FROM fact_sales
