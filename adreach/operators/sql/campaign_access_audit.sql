-- uses: recipient_fanout
SELECT campaign_id, list_sort(list(DISTINCT recipient)) AS recipients, count(DISTINCT recipient) AS n_recipients,
       count(*) AS visible_rows
FROM recipient_fanout GROUP BY campaign_id
