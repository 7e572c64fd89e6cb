-- products_bought_together: pairs of products with a positive quantity in the same order.
WITH b AS (SELECT DISTINCT OrderID, ProductID FROM fact_sales WHERE Qty > 0 AND ProductID IS NOT NULL),
c AS (SELECT ProductID, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.ProductID AS a, y.ProductID AS b, COUNT(*) AS n
      FROM b x JOIN b y ON x.OrderID = y.OrderID AND x.ProductID < y.ProductID GROUP BY 1, 2)
SELECT p.a AS ProductA, p.b AS ProductB, p.n AS Orders, ca.n AS OrdersA, cb.n AS OrdersB,
       CAST(p.n AS DOUBLE) * (SELECT COUNT(DISTINCT OrderID) FROM b) / (CAST(ca.n AS DOUBLE) * cb.n) AS Lift
FROM p JOIN c ca ON ca.ProductID = p.a JOIN c cb ON cb.ProductID = p.b
