-- channel_month_traffic: observed (channel, month-end) pairs.
WITH w AS (
    SELECT f.DateKey, d.Date, f.ChannelID, c.ChannelName, c.Type, f.CampaignID, f.Sessions, f.Conversions, f.Spend, f.ReportedAt
    FROM fact_web f LEFT JOIN dim_date d ON d.DateKey = f.DateKey LEFT JOIN dim_channel c ON c.ChannelID = f.ChannelID
)
SELECT ChannelName, last_day(Date) AS Month, CAST(COALESCE(SUM(Sessions), 0) AS BIGINT) AS Sessions, CAST(COALESCE(SUM(Spend), 0) AS DOUBLE) AS Spend
FROM w WHERE Date IS NOT NULL AND ChannelName IS NOT NULL GROUP BY 1, 2
