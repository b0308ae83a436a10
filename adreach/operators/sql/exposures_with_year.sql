SELECT *, CAST(year("timestamp") AS INTEGER) AS exposure_year FROM exposures
