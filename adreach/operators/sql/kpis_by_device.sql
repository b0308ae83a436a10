-- uses: campaign_raw
SELECT campaign_id, device_type, count(*) AS impressions, count(DISTINCT viewer_id) AS viewers FROM campaign_raw GROUP BY ALL
