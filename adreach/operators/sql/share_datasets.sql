-- uses: share_end_state
, direct AS (SELECT share, dataset, source, with_history, filters FROM share_end_state WHERE NOT is_schema),
schema_tables AS (SELECT unnest(['campaigns', 'ads', 'viewers', 'exposures', 'conversions', 'attributions', 'campaign_raw', 'campaign_kpis']) AS t)
SELECT * FROM direct
UNION ALL
SELECT e.share, s.t, s.t, false, CAST([] AS STRUCT("column" VARCHAR, op VARCHAR, "value" VARCHAR)[])
FROM share_end_state e JOIN schema_tables s ON e.is_schema
WHERE NOT EXISTS (SELECT 1 FROM direct d WHERE d.share = e.share AND d.dataset = s.t)
