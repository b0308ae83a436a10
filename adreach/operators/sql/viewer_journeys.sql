-- uses: touch_pairs
SELECT conversion_id, viewer_id, count(*) AS touches, list(campaign_id ORDER BY ts, exposure_id) AS path
FROM touch_pairs GROUP BY conversion_id, viewer_id
