-- uses: campaign_raw_partitioned
SELECT * FROM campaign_raw_partitioned WHERE campaign_id = 'CAMP032' AND exposure_timestamp < DATE '2024-04-01'
