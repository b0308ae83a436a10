-- uses: campaign_raw
SELECT campaign_id,
  count(*) FILTER (WHERE campaign_start_date <= exposure_timestamp AND exposure_timestamp <= campaign_end_date) AS in_flight,
  count(*) FILTER (WHERE exposure_timestamp IS NOT NULL AND campaign_start_date IS NOT NULL AND campaign_end_date IS NOT NULL
                   AND NOT (campaign_start_date <= exposure_timestamp AND exposure_timestamp <= campaign_end_date)) AS out_of_flight,
  count(*) FILTER (WHERE exposure_timestamp IS NULL OR campaign_start_date IS NULL OR campaign_end_date IS NULL) AS unknown_flight
FROM campaign_raw GROUP BY campaign_id
