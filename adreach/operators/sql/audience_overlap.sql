-- uses: campaign_raw
, seen AS (SELECT DISTINCT advertiser, campaign_id, viewer_id FROM campaign_raw WHERE advertiser IS NOT NULL),
reach AS (SELECT advertiser, campaign_id, count(*) AS viewers FROM seen GROUP BY ALL)
SELECT a.advertiser, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_viewers,
       any_value(ra.viewers) AS viewers_a, any_value(rb.viewers) AS viewers_b,
       count(*) / (any_value(ra.viewers) + any_value(rb.viewers) - count(*)) AS jaccard
FROM seen a JOIN seen b ON a.advertiser = b.advertiser AND a.viewer_id = b.viewer_id AND a.campaign_id < b.campaign_id
JOIN reach ra ON ra.advertiser = a.advertiser AND ra.campaign_id = a.campaign_id
JOIN reach rb ON rb.advertiser = b.advertiser AND rb.campaign_id = b.campaign_id
GROUP BY a.advertiser, a.campaign_id, b.campaign_id
