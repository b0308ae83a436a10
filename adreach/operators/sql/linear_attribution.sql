-- uses: touch_pairs
SELECT conversion_id, exposure_id, campaign_id, 1.0 / count(*) OVER (PARTITION BY conversion_id) AS credit,
       value / count(*) OVER (PARTITION BY conversion_id) AS credited_value
FROM touch_pairs
