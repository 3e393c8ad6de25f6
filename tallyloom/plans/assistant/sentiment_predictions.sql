SELECT shots, human_label AS truth, if(word IN ('positive', 'negative', 'mixed'), word, 'other') AS guess
FROM (SELECT *, lower(trim(reply, ${white_space})) AS word FROM (${parsed_calls}))
WHERE task = 'sentiment' AND human_label IN ('positive', 'negative', 'mixed') AND reply IS NOT NULL
