-- uses: touch_pairs
, conv AS (SELECT DISTINCT conversion_id, conversion_type FROM conversions)
SELECT c.conversion_type, count(*) AS conversions,
       count(*) FILTER (WHERE c.conversion_id IN (SELECT conversion_id FROM touch_pairs)) AS with_touch,
       count(*) FILTER (WHERE c.conversion_id IN (SELECT conversion_id FROM touch_pairs)) / count(*) AS coverage
FROM conv c GROUP BY c.conversion_type
