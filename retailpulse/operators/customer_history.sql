-- customer_history: runs of equal country and segment per customer, with the lines sold in each.
WITH day AS (
    SELECT *, CAST(UpdatedAt AS DATE) AS day FROM dim_customer
    QUALIFY ROW_NUMBER() OVER (PARTITION BY CustomerID, CAST(UpdatedAt AS DATE)
        ORDER BY UpdatedAt DESC NULLS LAST, Country DESC NULLS LAST, Segment DESC NULLS LAST, Region DESC NULLS LAST) = 1
),
v AS (SELECT d.CustomerID, d.day, g.Country, g.CountryCode, g.Region, d.Segment,
             ROW_NUMBER() OVER (PARTITION BY d.CustomerID ORDER BY d.day NULLS FIRST) AS i
      FROM day d LEFT JOIN dim_geo g ON lower(trim(g.Country)) = lower(trim(d.Country))),
c AS (SELECT b.*, SUM(CASE WHEN a.i IS NOT NULL AND a.Country IS NOT DISTINCT FROM b.Country
                            AND a.Segment IS NOT DISTINCT FROM b.Segment THEN 0 ELSE 1 END)
                      OVER (PARTITION BY b.CustomerID ORDER BY b.i) AS p
      FROM v b LEFT JOIN v a ON a.CustomerID = b.CustomerID AND a.i = b.i - 1),
q AS (SELECT CustomerID, p, ANY_VALUE(Country) AS Country, ANY_VALUE(CountryCode) AS CountryCode, ANY_VALUE(Region) AS Region,
             ANY_VALUE(Segment) AS Segment, CASE WHEN p > 1 THEN MIN(day) END AS f FROM c GROUP BY CustomerID, p),
r AS (SELECT *, LEAD(f) OVER (PARTITION BY CustomerID ORDER BY p) - 1 AS t FROM q),
l AS (SELECT s.*, d.Date FROM (SELECT DISTINCT ON (SalesLineID) * FROM fact_sales) s JOIN dim_date d ON d.DateKey = s.DateKey)
SELECT r.CustomerID, CAST(r.p AS INT) AS Period, r.f AS ValidFrom, r.t AS ValidTo, r.Country, r.CountryCode, r.Region, r.Segment,
       COUNT(l.SalesLineID) AS Lines, CAST(COALESCE(SUM(l.Qty * l.UnitPrice * (1 - l.Discount)), 0) AS DOUBLE) AS Revenue
FROM r LEFT JOIN l ON l.CustomerID = r.CustomerID AND (r.f IS NULL OR l.Date >= r.f) AND (r.t IS NULL OR l.Date <= r.t)
GROUP BY ALL
