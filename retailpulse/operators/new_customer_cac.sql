-- new_customer_cac: customers counted at their first dated purchase, against the channel's spend that month.
WITH f AS (
    SELECT s.CustomerID, s.ChannelID, d.Date,
           ROW_NUMBER() OVER (PARTITION BY s.CustomerID ORDER BY d.Date, s.SalesLineID) AS rk
    FROM fact_sales s JOIN dim_date d ON d.DateKey = s.DateKey WHERE s.CustomerID IS NOT NULL
),
n AS (SELECT c.ChannelName, last_day(f.Date) AS Month, COUNT(*) AS n
      FROM f JOIN dim_channel c ON c.ChannelID = f.ChannelID WHERE f.rk = 1 GROUP BY 1, 2),
w AS (SELECT c.ChannelName, last_day(d.Date) AS Month, COALESCE(SUM(w.Spend), 0) AS Spend
      FROM fact_web w JOIN dim_date d ON d.DateKey = w.DateKey JOIN dim_channel c ON c.ChannelID = w.ChannelID GROUP BY 1, 2)
SELECT COALESCE(n.ChannelName, w.ChannelName) AS ChannelName, COALESCE(n.Month, w.Month) AS Month,
       COALESCE(n.n, 0) AS NewCustomers, CAST(COALESCE(w.Spend, 0) AS DOUBLE) AS Spend,
       CAST(COALESCE(w.Spend, 0) AS DOUBLE) / NULLIF(COALESCE(n.n, 0), 0) AS CAC
FROM n FULL JOIN w ON w.ChannelName = n.ChannelName AND w.Month = n.Month
