-- uses: campaign_raw_partitioned, recipient_entitlements
SELECT r.* FROM campaign_raw_partitioned r
WHERE EXISTS (
  SELECT 1 FROM recipient_entitlements e
  WHERE e.recipient = 'agency_blue' AND e.source = 'campaign_raw'
    AND (e.campaign_id IS NULL OR r.campaign_id = e.campaign_id)
    AND (e.campaign_pattern IS NULL OR r.campaign_id LIKE e.campaign_pattern)
    AND (e.year_pattern IS NULL OR CAST(r.exposure_year AS VARCHAR) LIKE e.year_pattern))
