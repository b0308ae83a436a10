-- uses: touch_pairs
, w AS (SELECT *, pow(2.0, -date_diff('second', ts, cts) / (7 * 86400.0)) AS weight FROM touch_pairs)
SELECT conversion_id, exposure_id, campaign_id, weight / sum(weight) OVER (PARTITION BY conversion_id) AS credit,
       value * weight / sum(weight) OVER (PARTITION BY conversion_id) AS credited_value
FROM w
