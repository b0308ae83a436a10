-- uses: campaign_raw
, bad AS (
  SELECT DISTINCT viewer_id FROM (
    SELECT viewer_id FROM campaign_raw WHERE exposure_timestamp IS NOT NULL
    GROUP BY viewer_id, CAST(exposure_timestamp AS DATE) HAVING count(*) > 50)
), marked AS (SELECT r.*, r.viewer_id IN (SELECT viewer_id FROM bad) AS invalid FROM campaign_raw r)
SELECT campaign_id, count(*), count(*) FILTER (invalid), count(DISTINCT viewer_id), count(DISTINCT viewer_id) FILTER (NOT invalid)
FROM marked GROUP BY campaign_id
