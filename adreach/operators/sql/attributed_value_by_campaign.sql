SELECT a.campaign_id, t.attribution_model, count(*) AS attributions,
       coalesce(sum(t.attribution_weight), 0) AS weight_sum,
       coalesce(sum(t.attribution_weight * c.value), 0) AS attributed_value
FROM attributions t
JOIN (SELECT DISTINCT conversion_id, value FROM conversions) c ON t.conversion_id = c.conversion_id
JOIN (SELECT DISTINCT exposure_id, ad_id FROM exposures) e ON t.exposure_id = e.exposure_id
JOIN ads a ON e.ad_id = a.ad_id JOIN campaigns k ON a.campaign_id = k.campaign_id
GROUP BY a.campaign_id, t.attribution_model
