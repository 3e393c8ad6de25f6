WITH steps AS (
    SELECT gateway, score, count(*) FILTER (label = 0) AS ham, count(*) FILTER (label = 1) AS spam
    FROM (${gateway_scores}) GROUP BY ALL
), kept AS (
    SELECT gateway, score AS threshold,
           (sum(ham) OVER falling)::BIGINT AS false_positives, (sum(spam) OVER falling)::BIGINT AS true_positives,
           false_positives / sum(ham) OVER whole AS fpr, true_positives / sum(spam) OVER whole AS tpr
    FROM steps
    WINDOW whole AS (PARTITION BY gateway), falling AS (PARTITION BY gateway ORDER BY score DESC)
    QUALIFY sum(ham) OVER whole > 0 AND sum(spam) OVER whole > 0
        AND (row_number() OVER falling = 1 OR lead([ham, spam]) OVER falling IS DISTINCT FROM [ham, spam])
)
SELECT gateway, row_number() OVER (PARTITION BY gateway ORDER BY threshold DESC) AS point_no, * EXCLUDE (gateway)
FROM kept
UNION ALL
SELECT DISTINCT gateway, 0, NULL, 0, 0, 0, 0 FROM kept
