-- channel_cac: spend per conversion per known channel.
WITH w AS (
    SELECT f.DateKey, d.Date, f.ChannelID, c.ChannelName, c.Type, f.CampaignID, f.Sessions, f.Conversions, f.Spend, f.ReportedAt
    FROM fact_web f LEFT JOIN dim_date d ON d.DateKey = f.DateKey LEFT JOIN dim_channel c ON c.ChannelID = f.ChannelID
)
SELECT ChannelName, CAST(COALESCE(SUM(Spend), 0) AS DOUBLE) AS Spend, CAST(COALESCE(SUM(Conversions), 0) AS BIGINT) AS Conversions,
       CASE WHEN COALESCE(SUM(Conversions), 0) = 0 THEN NULL ELSE CAST(COALESCE(SUM(Spend), 0) AS DOUBLE) / SUM(Conversions) END AS CAC
FROM w WHERE Date IS NOT NULL AND ChannelName IS NOT NULL GROUP BY ChannelName
