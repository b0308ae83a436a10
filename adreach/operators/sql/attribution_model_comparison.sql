-- uses: last_touch_attribution, first_touch_attribution, linear_attribution, time_decay_attribution
, allrows AS (
  SELECT 'last_touch' AS m, * FROM last_touch_attribution UNION ALL
  SELECT 'first_touch', * FROM first_touch_attribution UNION ALL
  SELECT 'linear', * FROM linear_attribution UNION ALL
  SELECT 'time_decay', * FROM time_decay_attribution
)
SELECT campaign_id,
  coalesce(sum(credit) FILTER (WHERE m = 'last_touch'), 0) AS last_touch_conversions,
  coalesce(sum(credited_value) FILTER (WHERE m = 'last_touch'), 0) AS last_touch_value,
  coalesce(sum(credit) FILTER (WHERE m = 'first_touch'), 0) AS first_touch_conversions,
  coalesce(sum(credited_value) FILTER (WHERE m = 'first_touch'), 0) AS first_touch_value,
  coalesce(sum(credit) FILTER (WHERE m = 'linear'), 0) AS linear_conversions,
  coalesce(sum(credited_value) FILTER (WHERE m = 'linear'), 0) AS linear_value,
  coalesce(sum(credit) FILTER (WHERE m = 'time_decay'), 0) AS time_decay_conversions,
  coalesce(sum(credited_value) FILTER (WHERE m = 'time_decay'), 0) AS time_decay_value
FROM allrows GROUP BY campaign_id
