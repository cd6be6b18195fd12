SELECT * EXCLUDE (edition) FROM points_in_districts WHERE edition = 'present'
