-- line_cost: quantity times the line's own unit cost.
SELECT SalesLineID, CAST(Qty * Cost AS DOUBLE) AS CostAmt FROM fact_sales
