SELECT a.campaign_id, e.ad_id, e.exposure_id, e.viewer_id, e."timestamp" AS exposure_timestamp,
       c.advertiser, c.start_date AS campaign_start_date, c.end_date AS campaign_end_date, c.budget
FROM (SELECT DISTINCT * FROM exposures) e JOIN ads a ON e.ad_id = a.ad_id JOIN campaigns c ON a.campaign_id = c.campaign_id
