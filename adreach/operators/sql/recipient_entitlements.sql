-- uses: share_datasets
SELECT g.recipient, g.share, d.dataset, d.source,
       (list_filter(d.filters, lambda f: f."column" = 'campaign_id' AND f.op = '='))[1]."value" AS campaign_id,
       (list_filter(d.filters, lambda f: f."column" = 'campaign_id' AND f.op = 'like'))[1]."value" AS campaign_pattern,
       (list_filter(d.filters, lambda f: f."column" = 'exposure_year'))[1]."value" AS year_pattern
FROM (SELECT DISTINCT recipient, share FROM share_grants) g JOIN share_datasets d ON g.share = d.share
