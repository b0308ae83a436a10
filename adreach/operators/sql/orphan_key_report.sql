WITH refs AS (
  SELECT 'exposures.ad_id' AS relation, e.ad_id AS ref, EXISTS (SELECT 1 FROM ads p WHERE p.ad_id = e.ad_id) AS found FROM exposures e
  UNION ALL SELECT 'exposures.viewer_id', e.viewer_id, EXISTS (SELECT 1 FROM viewers p WHERE p.viewer_id = e.viewer_id) FROM exposures e
  UNION ALL SELECT 'ads.campaign_id', a.campaign_id, EXISTS (SELECT 1 FROM campaigns p WHERE p.campaign_id = a.campaign_id) FROM ads a
  UNION ALL SELECT 'conversions.viewer_id', c.viewer_id, EXISTS (SELECT 1 FROM viewers p WHERE p.viewer_id = c.viewer_id) FROM conversions c
  UNION ALL SELECT 'attributions.conversion_id', t.conversion_id, EXISTS (SELECT 1 FROM conversions p WHERE p.conversion_id = t.conversion_id) FROM attributions t
  UNION ALL SELECT 'attributions.exposure_id', t.exposure_id, EXISTS (SELECT 1 FROM exposures p WHERE p.exposure_id = t.exposure_id) FROM attributions t
)
SELECT relation, count(*) AS rows_checked, count(*) FILTER (WHERE ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ref IS NOT NULL AND NOT found) AS dangling_refs,
       count(DISTINCT ref) FILTER (WHERE ref IS NOT NULL AND NOT found) AS dangling_distinct
FROM refs GROUP BY relation
