-- uses: campaign_raw
SELECT campaign_id, count(DISTINCT exposure_id) AS total_exposures FROM campaign_raw GROUP BY campaign_id
