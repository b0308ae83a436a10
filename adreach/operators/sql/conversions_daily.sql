SELECT CAST("timestamp" AS DATE) AS day, conversion_type, count(*) AS conversions, count(DISTINCT viewer_id) AS converters,
       sum(value) AS total_value, avg(value) AS avg_value
FROM (SELECT DISTINCT * FROM conversions) GROUP BY ALL
