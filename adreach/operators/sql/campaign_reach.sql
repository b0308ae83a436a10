-- uses: campaign_raw
SELECT campaign_id, count(DISTINCT viewer_id) AS total_viewers FROM campaign_raw GROUP BY campaign_id
