-- uses: campaign_raw
SELECT campaign_id, avg(age) AS avg_age FROM campaign_raw GROUP BY campaign_id
