-- uses: campaign_raw
SELECT campaign_id, date_trunc('hour', exposure_timestamp) AS window_start, count(DISTINCT exposure_id) AS impressions,
       count(DISTINCT viewer_id) AS viewers
FROM campaign_raw WHERE exposure_timestamp IS NOT NULL GROUP BY ALL
