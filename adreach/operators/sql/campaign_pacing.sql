-- uses: campaign_raw, valid_plans
, flight AS (
  SELECT c.campaign_id, CAST(start_date AS DATE) AS s, CAST(end_date AS DATE) AS e, p.impression_goal AS goal
  FROM campaigns c JOIN valid_plans p ON c.campaign_id = p.campaign_id
  WHERE p.impression_goal IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
), days AS (
  SELECT *, CAST(unnest(generate_series(s, least(e, (SELECT CAST(max("timestamp") AS DATE) FROM exposures)), INTERVAL 1 DAY)) AS DATE) AS day FROM flight
), counted AS (
  SELECT d.*, (SELECT count(*) FROM campaign_raw r WHERE r.campaign_id = d.campaign_id AND CAST(r.exposure_timestamp AS DATE) = d.day) AS impressions FROM days d
), paced AS (
  SELECT *, CAST(sum(impressions) OVER (PARTITION BY campaign_id ORDER BY day) AS BIGINT) AS delivered,
         CAST(goal * (day - s + 1) AS DOUBLE) / (e - s + 1) AS planned FROM counted
)
SELECT campaign_id, day, impressions, delivered, planned,
       CASE WHEN delivered < planned * 0.9 - 1e-6 THEN 'under' WHEN delivered > planned * 1.1 + 1e-6 THEN 'over' ELSE 'on_pace' END AS status
FROM paced
