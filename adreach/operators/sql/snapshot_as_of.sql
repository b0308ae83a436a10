-- uses: kpi_snapshot_history
SELECT campaign_id, total_viewers, total_exposures, total_budget, avg_age, median_age, age_quartiles
FROM kpi_snapshot_history WHERE snapshot_version = 3
