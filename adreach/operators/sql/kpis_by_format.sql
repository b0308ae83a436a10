-- uses: campaign_raw
SELECT ad_format, ad_duration, count(DISTINCT campaign_id) AS campaigns, count(*) AS impressions, count(DISTINCT viewer_id) AS viewers
FROM campaign_raw GROUP BY ALL
