-- uses: campaign_raw, age_quantiles
SELECT campaign_id, age_q25, age_q75 FROM age_quantiles
