-- uses: campaign_raw
, budgets AS (SELECT advertiser, campaign_id, any_value(budget) AS budget FROM campaign_raw GROUP BY ALL)
SELECT r.advertiser, count(DISTINCT r.campaign_id) AS campaigns, count(*) AS total_exposures,
       count(DISTINCT r.viewer_id) AS total_viewers,
       (SELECT sum(b.budget) FROM budgets b WHERE b.advertiser IS NOT DISTINCT FROM r.advertiser) AS total_budget
FROM campaign_raw r GROUP BY r.advertiser
