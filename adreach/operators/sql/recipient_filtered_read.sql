-- uses: campaign_raw_partitioned
SELECT * FROM campaign_raw_partitioned WHERE campaign_id = 'CAMP032' AND device_type = 'smart_tv'
