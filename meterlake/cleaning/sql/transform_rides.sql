SELECT * EXCLUDE (file_month) FROM ($clean_rides)
