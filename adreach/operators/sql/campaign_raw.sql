SELECT a.campaign_id, e.ad_id, e.viewer_id, e.exposure_id,
       e."timestamp" AS exposure_timestamp, e.device_type, e.content,
       v.age, v.gender, v.location, a.ad_format, a.ad_duration,
       c.advertiser, c.start_date AS campaign_start_date, c.end_date AS campaign_end_date, c.budget
FROM (SELECT DISTINCT * FROM exposures) e
JOIN viewers v ON e.viewer_id = v.viewer_id
JOIN ads a ON e.ad_id = a.ad_id
JOIN campaigns c ON a.campaign_id = c.campaign_id
