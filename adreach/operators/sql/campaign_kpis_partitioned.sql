-- uses: campaign_kpis
SELECT * FROM campaign_kpis
