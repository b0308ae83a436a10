-- uses: campaign_kpis
SELECT * FROM campaign_kpis WHERE campaign_id = 'CAMP001'
