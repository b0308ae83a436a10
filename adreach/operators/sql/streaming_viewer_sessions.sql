-- uses: campaign_raw
, t AS (
  SELECT viewer_id, campaign_id, exposure_timestamp AS ts,
         exposure_timestamp - lag(exposure_timestamp) OVER (PARTITION BY viewer_id ORDER BY exposure_timestamp) AS pause
  FROM campaign_raw WHERE exposure_timestamp IS NOT NULL
), s AS (
  SELECT *, count(*) FILTER (WHERE pause > INTERVAL 30 MINUTE) OVER (PARTITION BY viewer_id ORDER BY ts) AS session FROM t
)
SELECT viewer_id, min(ts), max(ts), count(*) AS impressions, count(DISTINCT campaign_id) AS campaigns FROM s GROUP BY viewer_id, session
