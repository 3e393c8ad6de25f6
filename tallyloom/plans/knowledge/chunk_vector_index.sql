SELECT * EXCLUDE (idf) FROM (${passage_weights})
