-- uses: campaign_raw
SELECT campaign_id, any_value(budget) AS total_budget FROM campaign_raw GROUP BY campaign_id
