SELECT * FROM stock_basic WHERE list_status IN ('L', 'P', 'D')
