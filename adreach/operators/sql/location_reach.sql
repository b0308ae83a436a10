-- uses: campaign_raw
SELECT location, count(DISTINCT viewer_id) AS viewers, count(*) AS impressions, count(DISTINCT campaign_id) AS campaigns
FROM campaign_raw GROUP BY location
