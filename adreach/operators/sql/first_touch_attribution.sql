-- uses: touch_pairs
SELECT conversion_id, exposure_id, campaign_id, 1.0::DOUBLE AS credit, value * 1.0 AS credited_value
FROM touch_pairs QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY ts, exposure_id) = 1
