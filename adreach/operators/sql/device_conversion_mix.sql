WITH seen AS (SELECT DISTINCT device_type, viewer_id FROM exposures WHERE viewer_id IS NOT NULL),
conv AS (SELECT DISTINCT viewer_id FROM conversions WHERE viewer_id IS NOT NULL)
SELECT device_type, count(*) AS viewers, count(conv.viewer_id) AS converters, count(conv.viewer_id) / count(*) AS conversion_rate
FROM seen LEFT JOIN conv ON seen.viewer_id = conv.viewer_id GROUP BY device_type
