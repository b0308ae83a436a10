-- uses: campaign_raw, age_quantiles
SELECT k.campaign_id,
       count(DISTINCT k.viewer_id) AS total_viewers,
       count(DISTINCT k.exposure_id) AS total_exposures,
       min(k.budget) AS total_budget,
       avg(k.age) AS avg_age,
       any_value(q.median_age) AS median_age,
       CASE WHEN any_value(q.age_q25) IS NULL THEN NULL ELSE [any_value(q.age_q25), any_value(q.age_q75)] END AS age_quartiles
FROM campaign_raw k JOIN age_quantiles q ON k.campaign_id = q.campaign_id
GROUP BY k.campaign_id
