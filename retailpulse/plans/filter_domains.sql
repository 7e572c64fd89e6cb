-- filter_domains: distinct filter values as stored, nulls left out.
SELECT DISTINCT 'Channel' AS Dimension, ChannelName AS Value FROM dim_channel WHERE ChannelName IS NOT NULL
UNION SELECT DISTINCT 'Country', Country FROM dim_customer WHERE Country IS NOT NULL
UNION SELECT DISTINCT 'Segment', Segment FROM dim_customer WHERE Segment IS NOT NULL
