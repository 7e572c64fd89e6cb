-- web_enriched: every web report with date and channel attributes.
WITH w AS (
    SELECT f.DateKey, d.Date, f.ChannelID, c.ChannelName, c.Type, f.CampaignID, f.Sessions, f.Conversions, f.Spend, f.ReportedAt
    FROM fact_web f LEFT JOIN dim_date d ON d.DateKey = f.DateKey LEFT JOIN dim_channel c ON c.ChannelID = f.ChannelID
)
SELECT DateKey, Date, ChannelID, ChannelName, Type, CampaignID, Sessions, Conversions, CAST(Spend AS DOUBLE) AS Spend, ReportedAt FROM w
