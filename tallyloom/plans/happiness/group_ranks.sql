SELECT * EXCLUDE (squares), rank <= 3 AS in_top, rank > count(*) OVER (PARTITION BY group_kind) - 3 AS in_bottom
FROM (SELECT *, row_number() OVER (PARTITION BY group_kind ORDER BY round(mean_score, 9) DESC, group_value)::INTEGER AS rank
      FROM (${group_scores}))
