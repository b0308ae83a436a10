WITH conv AS (
  SELECT DISTINCT conversion_id, viewer_id, "timestamp" AS cts, value FROM conversions WHERE viewer_id IS NOT NULL
), t AS (
  SELECT e.exposure_id, e.viewer_id, e."timestamp" AS ts, a.campaign_id
  FROM (SELECT DISTINCT exposure_id, ad_id, viewer_id, "timestamp" FROM exposures) e
  JOIN ads a ON e.ad_id = a.ad_id JOIN campaigns c ON a.campaign_id = c.campaign_id
  WHERE e.viewer_id IS NOT NULL AND e."timestamp" IS NOT NULL
)
SELECT conv.conversion_id, conv.viewer_id, conv.cts, conv.value, t.exposure_id, t.ts, t.campaign_id
FROM conv JOIN t ON conv.viewer_id = t.viewer_id AND t.ts <= conv.cts
