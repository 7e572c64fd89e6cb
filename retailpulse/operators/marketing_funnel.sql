-- marketing_funnel: totals over web reports with a calendar date.
WITH w AS (
    SELECT f.DateKey, d.Date, f.ChannelID, c.ChannelName, c.Type, f.CampaignID, f.Sessions, f.Conversions, f.Spend, f.ReportedAt
    FROM fact_web f LEFT JOIN dim_date d ON d.DateKey = f.DateKey LEFT JOIN dim_channel c ON c.ChannelID = f.ChannelID
),
t AS (SELECT COALESCE(SUM(Sessions), 0) AS se, COALESCE(SUM(Conversions), 0) AS co, COALESCE(SUM(Spend), 0) AS sp FROM w WHERE Date IS NOT NULL)
SELECT CAST(se AS BIGINT) AS Sessions, CAST(co AS BIGINT) AS Conversions, CAST(sp AS DOUBLE) AS Spend,
       CASE WHEN se = 0 THEN 0.0 ELSE CAST(co AS DOUBLE) / se END AS ConvRate
FROM t
