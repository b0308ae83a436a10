-- uses: campaign_raw
SELECT *, CAST(year(exposure_timestamp) AS INTEGER) AS exposure_year FROM campaign_raw
