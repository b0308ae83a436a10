-- uses: share_end_state, campaign_raw_partitioned
, d AS (
  SELECT share, dataset,
         (list_filter(filters, lambda f: f."column" = 'campaign_id' AND f.op = '='))[1]."value" AS ceq,
         (list_filter(filters, lambda f: f."column" = 'campaign_id' AND f.op = 'like'))[1]."value" AS cpat,
         (list_filter(filters, lambda f: f."column" = 'exposure_year'))[1]."value" AS ypat
  FROM share_end_state WHERE with_history AND NOT is_schema AND source = 'campaign_raw'
), v AS (SELECT CAST(unnest(range(1, 9)) AS INTEGER) AS v),
counted AS (
  SELECT d.share, d.dataset, v.v, (
    SELECT count(*) FROM campaign_raw_partitioned r
    WHERE r.exposure_timestamp < make_date(2024, v.v + 1, 1)
      AND (d.ceq IS NULL OR r.campaign_id = d.ceq) AND (d.cpat IS NULL OR r.campaign_id LIKE d.cpat)
      AND (d.ypat IS NULL OR CAST(r.exposure_year AS VARCHAR) LIKE d.ypat)) AS n
  FROM d CROSS JOIN v
)
SELECT share, dataset, v, n, n - coalesce(lag(n) OVER (PARTITION BY share, dataset ORDER BY v), 0) FROM counted
