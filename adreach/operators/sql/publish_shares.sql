-- uses: share_datasets, campaign_raw_partitioned, campaign_kpis
, d AS (
  SELECT share, dataset, source, with_history,
         (list_filter(filters, lambda f: f."column" = 'campaign_id' AND f.op = '='))[1]."value" AS ceq,
         (list_filter(filters, lambda f: f."column" = 'campaign_id' AND f.op = 'like'))[1]."value" AS cpat,
         (list_filter(filters, lambda f: f."column" = 'exposure_year'))[1]."value" AS ypat
  FROM share_datasets WHERE source IS NOT NULL
)
SELECT share, dataset, source, with_history,
  CASE source
    WHEN 'campaign_raw' THEN (SELECT count(*) FROM campaign_raw_partitioned r
                              WHERE (d.ceq IS NULL OR r.campaign_id = d.ceq) AND (d.cpat IS NULL OR r.campaign_id LIKE d.cpat)
                                AND (d.ypat IS NULL OR CAST(r.exposure_year AS VARCHAR) LIKE d.ypat))
    WHEN 'campaign_kpis' THEN (SELECT count(*) FROM campaign_kpis k
                               WHERE (d.ceq IS NULL OR k.campaign_id = d.ceq) AND (d.cpat IS NULL OR k.campaign_id LIKE d.cpat))
    WHEN 'campaigns' THEN (SELECT count(*) FROM campaigns)
    WHEN 'ads' THEN (SELECT count(*) FROM ads)
    WHEN 'viewers' THEN (SELECT count(*) FROM viewers)
    WHEN 'exposures' THEN (SELECT count(*) FROM exposures)
    WHEN 'conversions' THEN (SELECT count(*) FROM conversions)
    WHEN 'attributions' THEN (SELECT count(*) FROM attributions)
  END AS row_count
FROM d
