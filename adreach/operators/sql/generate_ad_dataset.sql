SELECT 'campaigns' AS table_name, count(*) AS row_count FROM campaigns
UNION ALL SELECT 'ads', count(*) FROM ads
UNION ALL SELECT 'viewers', count(*) FROM viewers
UNION ALL SELECT 'exposures', count(*) FROM exposures
UNION ALL SELECT 'conversions', count(*) FROM conversions
UNION ALL SELECT 'attributions', count(*) FROM conversions
