-- uses: kpi_snapshot_history
, a AS (SELECT * FROM kpi_snapshot_history WHERE snapshot_version = 3),
b AS (SELECT * FROM kpi_snapshot_history WHERE snapshot_version = 4)
SELECT coalesce(a.campaign_id, b.campaign_id) AS campaign_id,
       CASE WHEN a.campaign_id IS NULL THEN 'insert' WHEN b.campaign_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       a.total_exposures AS exposures_before, a.total_viewers AS viewers_before,
       b.total_exposures AS exposures_after, b.total_viewers AS viewers_after
FROM a FULL OUTER JOIN b ON a.campaign_id = b.campaign_id
WHERE a.campaign_id IS NULL OR b.campaign_id IS NULL
   OR a.total_exposures IS DISTINCT FROM b.total_exposures
   OR a.total_viewers IS DISTINCT FROM b.total_viewers
   OR a.total_budget IS DISTINCT FROM b.total_budget
