-- uses: touch_pairs
, lt AS (SELECT * FROM touch_pairs QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY ts DESC, exposure_id) = 1),
h AS (SELECT campaign_id, date_diff('second', ts, cts) / 3600.0 AS hours FROM lt)
SELECT campaign_id, count(*) AS conversions, avg(hours) AS avg_hours, max(hours) AS max_hours,
       count(*) FILTER (WHERE hours <= 24) AS within_day
FROM h GROUP BY campaign_id
