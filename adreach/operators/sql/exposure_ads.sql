SELECT e.ad_id, e.exposure_id, e.viewer_id, e."timestamp", e.device_type, e.content, a.campaign_id, a.ad_format, a.ad_duration
FROM (SELECT DISTINCT * FROM exposures) e JOIN ads a ON e.ad_id = a.ad_id
