SELECT * FROM valid_sales WHERE row_id NOT IN (SELECT row_id FROM fenced_values WHERE is_outlier)
