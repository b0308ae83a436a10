-- uses: campaign_raw
SELECT campaign_id, gender, CAST(10 * floor(age / 10) AS INTEGER) AS age_band,
       count(*) AS impressions, count(DISTINCT viewer_id) AS viewers,
       count(*) / sum(count(*)) OVER (PARTITION BY campaign_id) AS impression_share
FROM campaign_raw GROUP BY campaign_id, gender, CAST(10 * floor(age / 10) AS INTEGER)
