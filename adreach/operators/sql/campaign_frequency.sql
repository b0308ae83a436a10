-- uses: campaign_raw
SELECT campaign_id, frequency, count(*) AS viewers
FROM (SELECT campaign_id, viewer_id, count(*) AS frequency FROM campaign_raw GROUP BY ALL) GROUP BY ALL
