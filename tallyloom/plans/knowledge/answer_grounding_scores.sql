SELECT * EXCLUDE (depth) FROM (${grounding_by_depth}) WHERE depth = 3
