SELECT * FROM index_basic WHERE market IN ('MSCI', 'CSI', 'SSE', 'SZSE', 'CICC', 'SW', 'OTH')
