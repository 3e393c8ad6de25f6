SELECT shots, actual, predicted, count(*) FILTER (truth = actual AND guess = predicted) AS n
FROM (SELECT *, unnest(['positive', 'negative', 'mixed', 'other']) AS predicted
      FROM (SELECT *, unnest(['positive', 'negative', 'mixed']) AS actual FROM (${sentiment_predictions})))
GROUP BY ALL
