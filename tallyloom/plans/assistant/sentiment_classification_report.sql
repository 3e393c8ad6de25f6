WITH tallies AS (
    SELECT shots, line, count(*) FILTER (truth = line AND guess = line) AS hits, count(*) FILTER (guess = line) AS called,
           count(*) FILTER (truth = line) AS support, avg((truth = guess)::INTEGER) AS accuracy
    FROM (SELECT *, unnest(['positive', 'negative', 'mixed', 'other']) AS line FROM (${sentiment_predictions}))
    GROUP BY ALL
), classes AS (
    SELECT shots, line, hits / greatest(called, 1) AS "precision", hits / greatest(support, 1) AS recall,
           2 * hits / (called + support) AS f1, support, accuracy
    FROM tallies WHERE called + support > 0
)
FROM classes
UNION ALL
SELECT shots, average, sum("precision" * weight) / sum(weight), sum(recall * weight) / sum(weight),
       sum(f1 * weight) / sum(weight), sum(support)::BIGINT, max(accuracy)
FROM (SELECT *, unnest(['macro avg', 'weighted avg']) AS average, unnest([1, support]) AS weight FROM classes)
GROUP BY shots, average
