-- customer_upsert: the latest version of each customer.
SELECT CustomerID, Region, Country, Segment, UpdatedAt FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID
        ORDER BY UpdatedAt DESC NULLS LAST, Country DESC NULLS LAST, Segment DESC NULLS LAST, Region DESC NULLS LAST) AS rk
    FROM dim_customer) WHERE rk = 1
