SELECT campaign_id, 'missing_start' AS issue, start_date, end_date FROM campaigns WHERE start_date IS NULL
UNION ALL SELECT campaign_id, 'missing_end', start_date, end_date FROM campaigns WHERE end_date IS NULL
UNION ALL SELECT campaign_id, 'end_before_start', start_date, end_date FROM campaigns WHERE end_date < start_date
