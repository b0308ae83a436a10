SELECT 'campaigns' AS table_name, 'campaign_id' AS column_name, count(*) AS row_count, count(*) - count("campaign_id") AS null_count, count(DISTINCT "campaign_id") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'advertiser' AS column_name, count(*) AS row_count, count(*) - count("advertiser") AS null_count, count(DISTINCT "advertiser") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'start_date' AS column_name, count(*) AS row_count, count(*) - count("start_date") AS null_count, count(DISTINCT "start_date") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'end_date' AS column_name, count(*) AS row_count, count(*) - count("end_date") AS null_count, count(DISTINCT "end_date") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'budget' AS column_name, count(*) AS row_count, count(*) - count("budget") AS null_count, count(DISTINCT "budget") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM campaigns
UNION ALL
SELECT 'ads' AS table_name, 'ad_id' AS column_name, count(*) AS row_count, count(*) - count("ad_id") AS null_count, count(DISTINCT "ad_id") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM ads
UNION ALL
SELECT 'ads' AS table_name, 'campaign_id' AS column_name, count(*) AS row_count, count(*) - count("campaign_id") AS null_count, count(DISTINCT "campaign_id") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM ads
UNION ALL
SELECT 'ads' AS table_name, 'ad_format' AS column_name, count(*) AS row_count, count(*) - count("ad_format") AS null_count, count(DISTINCT "ad_format") AS distinct_count, count(*) FILTER (WHERE "ad_format" NOT IN ('pre-roll', 'mid-roll', 'banner')) AS out_of_domain FROM ads
UNION ALL
SELECT 'ads' AS table_name, 'ad_duration' AS column_name, count(*) AS row_count, count(*) - count("ad_duration") AS null_count, count(DISTINCT "ad_duration") AS distinct_count, count(*) FILTER (WHERE "ad_duration" NOT IN (15, 30, 60)) AS out_of_domain FROM ads
UNION ALL
SELECT 'viewers' AS table_name, 'viewer_id' AS column_name, count(*) AS row_count, count(*) - count("viewer_id") AS null_count, count(DISTINCT "viewer_id") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM viewers
UNION ALL
SELECT 'viewers' AS table_name, 'age' AS column_name, count(*) AS row_count, count(*) - count("age") AS null_count, count(DISTINCT "age") AS distinct_count, count(*) FILTER (WHERE "age" NOT BETWEEN 18 AND 80) AS out_of_domain FROM viewers
UNION ALL
SELECT 'viewers' AS table_name, 'gender' AS column_name, count(*) AS row_count, count(*) - count("gender") AS null_count, count(DISTINCT "gender") AS distinct_count, count(*) FILTER (WHERE "gender" NOT IN ('M', 'F', 'Other')) AS out_of_domain FROM viewers
UNION ALL
SELECT 'viewers' AS table_name, 'location' AS column_name, count(*) AS row_count, count(*) - count("location") AS null_count, count(DISTINCT "location") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM viewers
UNION ALL
SELECT 'exposures' AS table_name, 'exposure_id' AS column_name, count(*) AS row_count, count(*) - count("exposure_id") AS null_count, count(DISTINCT "exposure_id") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM exposures
UNION ALL
SELECT 'exposures' AS table_name, 'ad_id' AS column_name, count(*) AS row_count, count(*) - count("ad_id") AS null_count, count(DISTINCT "ad_id") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM exposures
UNION ALL
SELECT 'exposures' AS table_name, 'viewer_id' AS column_name, count(*) AS row_count, count(*) - count("viewer_id") AS null_count, count(DISTINCT "viewer_id") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM exposures
UNION ALL
SELECT 'exposures' AS table_name, 'timestamp' AS column_name, count(*) AS row_count, count(*) - count("timestamp") AS null_count, count(DISTINCT "timestamp") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM exposures
UNION ALL
SELECT 'exposures' AS table_name, 'device_type' AS column_name, count(*) AS row_count, count(*) - count("device_type") AS null_count, count(DISTINCT "device_type") AS distinct_count, count(*) FILTER (WHERE "device_type" NOT IN ('mobile', 'tablet', 'smart_tv', 'desktop')) AS out_of_domain FROM exposures
UNION ALL
SELECT 'exposures' AS table_name, 'content' AS column_name, count(*) AS row_count, count(*) - count("content") AS null_count, count(DISTINCT "content") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM exposures
UNION ALL
SELECT 'conversions' AS table_name, 'conversion_id' AS column_name, count(*) AS row_count, count(*) - count("conversion_id") AS null_count, count(DISTINCT "conversion_id") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM conversions
UNION ALL
SELECT 'conversions' AS table_name, 'viewer_id' AS column_name, count(*) AS row_count, count(*) - count("viewer_id") AS null_count, count(DISTINCT "viewer_id") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM conversions
UNION ALL
SELECT 'conversions' AS table_name, 'conversion_type' AS column_name, count(*) AS row_count, count(*) - count("conversion_type") AS null_count, count(DISTINCT "conversion_type") AS distinct_count, count(*) FILTER (WHERE "conversion_type" NOT IN ('subscription', 'app_install', 'content_view')) AS out_of_domain FROM conversions
UNION ALL
SELECT 'conversions' AS table_name, 'timestamp' AS column_name, count(*) AS row_count, count(*) - count("timestamp") AS null_count, count(DISTINCT "timestamp") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM conversions
UNION ALL
SELECT 'conversions' AS table_name, 'value' AS column_name, count(*) AS row_count, count(*) - count("value") AS null_count, count(DISTINCT "value") AS distinct_count, count(*) FILTER (WHERE "value" NOT BETWEEN 0 AND 100) AS out_of_domain FROM conversions
UNION ALL
SELECT 'attributions' AS table_name, 'attribution_id' AS column_name, count(*) AS row_count, count(*) - count("attribution_id") AS null_count, count(DISTINCT "attribution_id") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM attributions
UNION ALL
SELECT 'attributions' AS table_name, 'conversion_id' AS column_name, count(*) AS row_count, count(*) - count("conversion_id") AS null_count, count(DISTINCT "conversion_id") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM attributions
UNION ALL
SELECT 'attributions' AS table_name, 'exposure_id' AS column_name, count(*) AS row_count, count(*) - count("exposure_id") AS null_count, count(DISTINCT "exposure_id") AS distinct_count, CAST(NULL AS BIGINT) AS out_of_domain FROM attributions
UNION ALL
SELECT 'attributions' AS table_name, 'attribution_model' AS column_name, count(*) AS row_count, count(*) - count("attribution_model") AS null_count, count(DISTINCT "attribution_model") AS distinct_count, count(*) FILTER (WHERE "attribution_model" NOT IN ('last_touch', 'first_touch', 'linear', 'time_decay')) AS out_of_domain FROM attributions
UNION ALL
SELECT 'attributions' AS table_name, 'attribution_weight' AS column_name, count(*) AS row_count, count(*) - count("attribution_weight") AS null_count, count(DISTINCT "attribution_weight") AS distinct_count, count(*) FILTER (WHERE "attribution_weight" NOT BETWEEN 0 AND 1) AS out_of_domain FROM attributions
