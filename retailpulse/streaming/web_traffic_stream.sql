-- web_traffic_stream: daily channel totals over the latest report per campaign-day.
WITH l AS (SELECT DISTINCT * FROM fact_web f
           WHERE ReportedAt = (SELECT MAX(ReportedAt) FROM fact_web g WHERE g.DateKey = f.DateKey AND g.CampaignID = f.CampaignID))
SELECT DateKey, ChannelID, CAST(COALESCE(SUM(Sessions), 0) AS BIGINT) AS Sessions, CAST(COALESCE(SUM(Conversions), 0) AS BIGINT) AS Conversions,
       CAST(COALESCE(SUM(Spend), 0) AS DOUBLE) AS Spend
FROM l GROUP BY DateKey, ChannelID
