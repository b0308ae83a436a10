-- uses: campaign_raw
SELECT 'campaign' AS level, advertiser, campaign_id, count(*) AS impressions, count(DISTINCT viewer_id) AS viewers
FROM campaign_raw GROUP BY advertiser, campaign_id
UNION ALL
SELECT 'advertiser', advertiser, NULL, count(*), count(DISTINCT viewer_id) FROM campaign_raw GROUP BY advertiser
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(DISTINCT viewer_id) FROM campaign_raw
