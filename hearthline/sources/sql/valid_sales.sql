SELECT * FROM valid_records WHERE dataset = 'sold'
