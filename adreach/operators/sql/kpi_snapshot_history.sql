-- uses: campaign_raw
, versions AS (SELECT CAST(v AS INTEGER) AS snapshot_version, make_timestamp(2024, v + 1, 1, 0, 0, 0) AS cutoff FROM range(1, 9) t(v)),
cut AS (SELECT v.snapshot_version, r.* FROM campaign_raw r JOIN versions v ON r.exposure_timestamp < v.cutoff),
h AS (SELECT snapshot_version, campaign_id, age, count(*) AS c FROM cut WHERE age IS NOT NULL GROUP BY ALL),
rk AS (SELECT *, sum(c) OVER (PARTITION BY snapshot_version, campaign_id ORDER BY age) AS cum,
              sum(c) OVER (PARTITION BY snapshot_version, campaign_id) AS n FROM h),
q AS (SELECT snapshot_version, campaign_id,
             min(age) FILTER (WHERE cum >= ceil(0.5 * n)) AS med,
             min(age) FILTER (WHERE cum >= ceil(0.25 * n)) AS q25,
             min(age) FILTER (WHERE cum >= ceil(0.75 * n)) AS q75
      FROM rk GROUP BY ALL)
SELECT r.snapshot_version, r.campaign_id, count(DISTINCT r.viewer_id) AS total_viewers, count(DISTINCT r.exposure_id) AS total_exposures,
       min(r.budget) AS total_budget, avg(r.age) AS avg_age, any_value(q.med) AS median_age,
       CASE WHEN any_value(q.q25) IS NULL THEN NULL ELSE [any_value(q.q25), any_value(q.q75)] END AS age_quartiles
FROM cut r LEFT JOIN q ON q.snapshot_version = r.snapshot_version AND q.campaign_id = r.campaign_id
GROUP BY r.snapshot_version, r.campaign_id
