-- uses: campaign_raw
, ranked AS (
  SELECT r.campaign_id, r.age,
         (SELECT count(*) FROM campaign_raw x WHERE x.campaign_id = r.campaign_id AND x.age <= r.age) AS at_or_below,
         (SELECT count(x.age) FROM campaign_raw x WHERE x.campaign_id = r.campaign_id) AS n
  FROM (SELECT DISTINCT campaign_id, age FROM campaign_raw WHERE age IS NOT NULL) r
)
SELECT c.campaign_id,
       min(age) FILTER (WHERE at_or_below >= ceil(0.5 * n)) AS median_age,
       min(age) FILTER (WHERE at_or_below >= ceil(0.25 * n)) AS age_q25,
       min(age) FILTER (WHERE at_or_below >= ceil(0.75 * n)) AS age_q75
FROM (SELECT DISTINCT campaign_id FROM campaign_raw) c LEFT JOIN ranked USING (campaign_id)
GROUP BY c.campaign_id
