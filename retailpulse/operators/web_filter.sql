-- web_filter: 2024 reports of the Search Ads and Social Ads channels.
WITH w AS (
    SELECT f.DateKey, d.Date, f.ChannelID, c.ChannelName, c.Type, f.CampaignID, f.Sessions, f.Conversions, f.Spend, f.ReportedAt
    FROM fact_web f LEFT JOIN dim_date d ON d.DateKey = f.DateKey LEFT JOIN dim_channel c ON c.ChannelID = f.ChannelID
)
SELECT DateKey, CampaignID, ChannelName, Sessions, ReportedAt FROM w
WHERE Date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND ChannelName IN ('Search Ads', 'Social Ads')
