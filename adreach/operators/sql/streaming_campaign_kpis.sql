-- uses: campaign_raw
SELECT campaign_id, count(DISTINCT exposure_id) AS total_exposures, count(DISTINCT viewer_id) AS total_viewers FROM campaign_raw GROUP BY ALL
