SELECT * FROM media_plans QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY plan_id DESC) = 1
