-- uses: campaign_raw
, pv AS (SELECT campaign_id, viewer_id, min(exposure_timestamp) AS first_seen FROM campaign_raw GROUP BY ALL),
conv AS (SELECT DISTINCT conversion_id, viewer_id, "timestamp" AS cts FROM conversions WHERE viewer_id IS NOT NULL),
hit AS (SELECT pv.campaign_id, pv.viewer_id, conv.conversion_id FROM pv JOIN conv ON pv.viewer_id = conv.viewer_id AND conv.cts >= pv.first_seen)
SELECT r.campaign_id, r.reach, coalesce(h.converters, 0) AS converters, coalesce(h.converters, 0) / r.reach AS conversion_rate,
       coalesce(h.conversions, 0) AS conversions
FROM (SELECT campaign_id, count(*) AS reach FROM pv GROUP BY ALL) r
LEFT JOIN (SELECT campaign_id, count(DISTINCT viewer_id) AS converters, count(DISTINCT conversion_id) AS conversions FROM hit GROUP BY ALL) h
ON r.campaign_id = h.campaign_id
