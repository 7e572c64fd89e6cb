-- subscription_billing_check: subscribed customer-months against charged ones, keeping those on one side only.
WITH m AS (SELECT DISTINCT date_trunc('month', Date)::DATE AS Month FROM dim_date WHERE last_day(Date) <= (SELECT MAX(Date) FROM dim_date)),
p AS (SELECT CustomerID, TRY_CAST(CASE WHEN regexp_full_match(StartDate, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN left(StartDate, 10) END AS DATE) AS s,
             TRY_CAST(CASE WHEN regexp_full_match(EndDate, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN left(EndDate, 10) END AS DATE) AS e FROM fact_subscriptions),
a AS (SELECT DISTINCT p.CustomerID, m.Month FROM p JOIN m ON p.s <= last_day(m.Month) AND (p.e IS NULL OR p.e >= m.Month)),
l AS (SELECT DISTINCT f.SalesLineID, f.CustomerID, m.Month, f.Qty * f.UnitPrice * (1 - f.Discount) AS r
      FROM fact_sales f JOIN dim_date d ON d.DateKey = f.DateKey JOIN m ON m.Month = date_trunc('month', d.Date)
      WHERE f.IsSubscription = 1 AND f.CustomerID IS NOT NULL),
c AS (SELECT CustomerID, Month, COALESCE(SUM(r), 0) AS r FROM l GROUP BY 1, 2)
SELECT COALESCE(a.CustomerID, c.CustomerID) AS CustomerID, COALESCE(a.Month, c.Month) AS Month,
       CASE WHEN c.Month IS NULL THEN 'not charged' ELSE 'not subscribed' END AS Issue, CAST(COALESCE(c.r, 0) AS DOUBLE) AS Amount
FROM a FULL JOIN c ON c.CustomerID = a.CustomerID AND c.Month = a.Month WHERE a.Month IS NULL OR c.Month IS NULL
