-- uses: campaign_raw
, d AS (SELECT DISTINCT campaign_id, viewer_id, CAST(exposure_timestamp AS DATE) AS day FROM campaign_raw WHERE exposure_timestamp IS NOT NULL),
days AS (SELECT DISTINCT campaign_id, day FROM d),
firsts AS (SELECT campaign_id, viewer_id, min(day) AS first_day FROM d GROUP BY ALL)
SELECT x.campaign_id, x.day,
       (SELECT count(*) FROM firsts f WHERE f.campaign_id = x.campaign_id AND f.first_day = x.day) AS new_viewers,
       (SELECT count(*) FROM firsts f WHERE f.campaign_id = x.campaign_id AND f.first_day <= x.day) AS cumulative_reach
FROM days x
