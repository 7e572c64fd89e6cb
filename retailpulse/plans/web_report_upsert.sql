-- web_report_upsert: the latest report per day and campaign.
SELECT DISTINCT DateKey, CampaignID, ChannelID, Sessions, Conversions, CAST(Spend AS DOUBLE) AS Spend, ReportedAt
FROM fact_web f
WHERE ReportedAt = (SELECT MAX(ReportedAt) FROM fact_web g WHERE g.DateKey = f.DateKey AND g.CampaignID = f.CampaignID)
