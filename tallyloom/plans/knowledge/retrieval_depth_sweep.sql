SELECT collection_id, depth, count(*) AS n_replies, avg(faithfulness) AS mean_faithfulness,
       count(*) FILTER (faithful) AS n_faithful
FROM (${grounding_by_depth}) GROUP BY ALL
