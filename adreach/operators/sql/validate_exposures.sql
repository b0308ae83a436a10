WITH counted AS (SELECT exposure_id, any_value(ad_id) AS ad_id, any_value(viewer_id) AS viewer_id, any_value("timestamp") AS ts, count(*) AS copies
                 FROM exposures GROUP BY exposure_id),
r AS (
  SELECT c.exposure_id, c.copies, list_sort(list_filter([
      CASE WHEN c.ad_id IS NULL THEN 'null_ad' END,
      CASE WHEN c.ad_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ads a WHERE a.ad_id = c.ad_id) THEN 'unknown_ad' END,
      CASE WHEN EXISTS (SELECT 1 FROM ads a WHERE a.ad_id = c.ad_id)
            AND NOT EXISTS (SELECT 1 FROM ads a JOIN campaigns k ON a.campaign_id = k.campaign_id WHERE a.ad_id = c.ad_id) THEN 'unknown_campaign' END,
      CASE WHEN c.viewer_id IS NULL THEN 'null_viewer' END,
      CASE WHEN c.viewer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM viewers v WHERE v.viewer_id = c.viewer_id) THEN 'unknown_viewer' END,
      CASE WHEN c.ts IS NULL THEN 'null_timestamp' END], lambda x: x IS NOT NULL)) AS reasons
  FROM counted c)
SELECT exposure_id, copies, reasons, len(reasons) = 0 AS is_valid FROM r
