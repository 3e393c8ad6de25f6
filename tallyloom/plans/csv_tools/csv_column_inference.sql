SELECT * EXCLUDE (filled) FROM (${file_columns})
