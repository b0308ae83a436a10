-- uses: campaign_raw, age_quantiles
SELECT campaign_id, median_age FROM age_quantiles
