SELECT e.viewer_id, e.exposure_id, e.ad_id, e."timestamp", e.device_type, e.content, v.age, v.gender, v.location
FROM (SELECT DISTINCT * FROM exposures) e JOIN viewers v ON e.viewer_id = v.viewer_id
