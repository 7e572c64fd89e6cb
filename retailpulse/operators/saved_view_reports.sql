-- saved_view_reports: each view filters the line x customer version rows by itself; traffic takes dates and channels only.
WITH v(View, lo, hi, chans, countries, segment, extra) AS (VALUES
    ('all', NULL::DATE, NULL::DATE, NULL::VARCHAR[], NULL::VARCHAR[], NULL::VARCHAR, 0.00::DECIMAL(5,4)),
    ('paid_2024', DATE '2024-01-01', DATE '2024-12-31', ['Search Ads', 'Social Ads'], NULL, NULL, 0.00),
    ('europe_offer', NULL, NULL, NULL, ['Italy', 'Netherlands', 'Poland', 'Sweden'], 'Consumer', 0.05)
),
s AS (
    SELECT v.View, strftime(d.Date, '%Y-%m') AS Month, c.ChannelName, p.Category, f.IsSubscription, f.Qty * f.Cost AS Cost,
           f.Qty * f.UnitPrice * CASE WHEN v.extra = 0 THEN 1 - f.Discount WHEN f.Discount IS NULL THEN NULL
                                      ELSE greatest(1 - f.Discount - v.extra, 0) END AS Revenue
    FROM fact_sales f JOIN dim_date d ON d.DateKey = f.DateKey
    LEFT JOIN dim_product p ON p.ProductID = f.ProductID LEFT JOIN dim_channel c ON c.ChannelID = f.ChannelID
    LEFT JOIN dim_customer cu ON cu.CustomerID = f.CustomerID
    JOIN v ON (v.lo IS NULL OR d.Date BETWEEN v.lo AND v.hi) AND (v.chans IS NULL OR list_contains(v.chans, c.ChannelName))
        AND (v.countries IS NULL OR list_contains(v.countries, cu.Country)) AND (v.segment IS NULL OR cu.Segment = v.segment)
),
w AS (
    SELECT v.View, strftime(d.Date, '%Y-%m') AS Month, c.ChannelName, w.Sessions, w.Spend
    FROM fact_web w JOIN dim_date d ON d.DateKey = w.DateKey LEFT JOIN dim_channel c ON c.ChannelID = w.ChannelID
    JOIN v ON (v.lo IS NULL OR d.Date BETWEEN v.lo AND v.hi) AND (v.chans IS NULL OR list_contains(v.chans, c.ChannelName))
),
r AS (
    SELECT View, 'total' AS Report, 'total' AS Item, Revenue, CASE WHEN IsSubscription = 1 THEN Revenue END AS MRR, Cost, NULL AS Sessions, NULL AS Spend FROM s
    UNION ALL SELECT View, 'month', Month, Revenue, CASE WHEN IsSubscription = 1 THEN Revenue END, Cost, NULL, NULL FROM s
    UNION ALL SELECT View, 'channel', ChannelName, Revenue, CASE WHEN IsSubscription = 1 THEN Revenue END, Cost, NULL, NULL FROM s
    UNION ALL SELECT View, 'category', Category, Revenue, CASE WHEN IsSubscription = 1 THEN Revenue END, Cost, NULL, NULL FROM s
    UNION ALL SELECT View, 'total', 'total', NULL, NULL, NULL, Sessions, Spend FROM w
    UNION ALL SELECT View, 'month', Month, NULL, NULL, NULL, Sessions, Spend FROM w
    UNION ALL SELECT View, 'channel', ChannelName, NULL, NULL, NULL, Sessions, Spend FROM w
    UNION ALL SELECT View, 'total', 'total', NULL, NULL, NULL, NULL, NULL FROM v
)
SELECT View, Report, Item, CAST(COALESCE(SUM(Revenue), 0) AS DOUBLE) AS Revenue, CAST(COALESCE(SUM(MRR), 0) AS DOUBLE) AS MRR,
       CAST(COALESCE(SUM(Cost), 0) AS DOUBLE) AS Cost,
       CASE WHEN Report <> 'category' THEN CAST(COALESCE(SUM(Sessions), 0) AS BIGINT) END AS Sessions,
       CASE WHEN Report <> 'category' THEN CAST(COALESCE(SUM(Spend), 0) AS DOUBLE) END AS Spend
FROM r WHERE Item IS NOT NULL GROUP BY 1, 2, 3
