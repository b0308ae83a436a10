-- uses: campaign_raw
SELECT campaign_id, CAST(exposure_timestamp AS DATE) AS day, count(*) AS impressions, count(DISTINCT viewer_id) AS viewers
FROM campaign_raw WHERE exposure_timestamp IS NOT NULL GROUP BY ALL
