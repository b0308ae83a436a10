-- uses: campaign_raw
, per AS (SELECT campaign_id, count(DISTINCT viewer_id) AS total_viewers, count(*) AS total_exposures FROM campaign_raw GROUP BY campaign_id)
SELECT CAST(row_number() OVER (ORDER BY total_viewers DESC, campaign_id) AS INTEGER) AS rank, campaign_id, total_viewers, total_exposures
FROM per QUALIFY rank <= 10
