-- uses: ratios
PIVOT (SELECT security_id, metric, if(value > 0, value, NULL) AS value FROM ratios)
ON metric IN ('pb', 'ps', 'pe', 'pcf') USING quantile_disc(value, 0.5)
