-- uses: campaign_raw, valid_plans, last_touch_attribution
, n AS (
  SELECT c.campaign_id, upper(p.currency) AS currency, c.budget,
         (SELECT count(*) FROM campaign_raw r WHERE r.campaign_id = c.campaign_id) AS impressions,
         (SELECT count(DISTINCT viewer_id) FROM campaign_raw r WHERE r.campaign_id = c.campaign_id) AS reach,
         (SELECT count(*) FROM last_touch_attribution l WHERE l.campaign_id = c.campaign_id) AS conversions
  FROM campaigns c LEFT JOIN valid_plans p ON c.campaign_id = p.campaign_id
)
SELECT *, 1000.0::DOUBLE * budget / nullif(impressions, 0), budget::DOUBLE / nullif(reach, 0), budget::DOUBLE / nullif(conversions, 0) FROM n
