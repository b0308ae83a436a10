-- uses: publish_shares
SELECT g.recipient, p.share, p.dataset, p.row_count
FROM (SELECT DISTINCT recipient, share FROM share_grants) g JOIN publish_shares p ON g.share = p.share
