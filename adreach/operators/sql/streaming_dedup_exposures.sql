SELECT DISTINCT * FROM exposures
