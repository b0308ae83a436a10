-- uses: last_touch_attribution, first_touch_attribution, linear_attribution, time_decay_attribution
, given AS (
  SELECT 'last_touch' AS m, conversion_id, exposure_id, credit FROM last_touch_attribution
  UNION ALL SELECT 'first_touch', conversion_id, exposure_id, credit FROM first_touch_attribution
  UNION ALL SELECT 'linear', conversion_id, exposure_id, credit FROM linear_attribution
  UNION ALL SELECT 'time_decay', conversion_id, exposure_id, credit FROM time_decay_attribution
), r AS (
  SELECT a.*, c.conversion_id AS c, e.exposure_id AS e, c.viewer_id AS cv, e.viewer_id AS ev, c."timestamp" AS ct, e."timestamp" AS et,
         CASE WHEN a.attribution_model IN ('last_touch', 'first_touch', 'linear', 'time_decay') THEN coalesce(g.credit, 0)::DOUBLE END AS w
  FROM attributions a
  LEFT JOIN (SELECT DISTINCT conversion_id, viewer_id, "timestamp" FROM conversions) c ON a.conversion_id = c.conversion_id
  LEFT JOIN (SELECT DISTINCT exposure_id, viewer_id, "timestamp" FROM exposures) e ON a.exposure_id = e.exposure_id
  LEFT JOIN given g ON g.m = a.attribution_model AND g.conversion_id = a.conversion_id AND g.exposure_id = a.exposure_id
)
SELECT attribution_id, attribution_weight, w,
  CASE WHEN w IS NULL THEN 'unknown_model' WHEN c IS NULL THEN 'unknown_conversion' WHEN e IS NULL THEN 'unknown_exposure'
       WHEN cv IS NULL OR ev IS NULL OR cv <> ev THEN 'other_viewer' WHEN et IS NULL OR et > ct THEN 'after_conversion'
       WHEN w = 0 THEN 'no_credit' WHEN attribution_weight IS NULL OR abs(attribution_weight - w) > 0.00006 THEN 'wrong_weight' ELSE 'ok' END
FROM r
