-- uses: campaign_raw
, pv AS (SELECT campaign_id, CAST(exposure_timestamp AS DATE) AS day, viewer_id, count(*) AS n
         FROM campaign_raw WHERE exposure_timestamp IS NOT NULL GROUP BY ALL)
SELECT campaign_id, day, count(*) AS viewers, sum(n) AS impressions, count(*) FILTER (WHERE n > 3) AS capped_viewers,
       sum(greatest(n - 3, 0)) AS excess_impressions
FROM pv GROUP BY campaign_id, day
