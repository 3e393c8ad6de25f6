WITH tried AS (
    SELECT gateway, step / 999 AS cut, sum(label) AS spam, sum(1 - label) AS ham,
           count(*) FILTER (label = 1 AND score >= step / 999) AS tp,
           count(*) FILTER (label = 0 AND score >= step / 999) AS fp
    FROM (SELECT *, unnest(range(1000)) AS step FROM (${gateway_scores})) GROUP BY gateway, step
), best AS (
    SELECT DISTINCT ON (gateway) *, 2 * tp / (tp + fp + spam) AS f1
    FROM tried WHERE spam > 0 AND ham > 0 ORDER BY f1 DESC, cut
)
SELECT DISTINCT ON (gateway) gateway, cut AS threshold, f1, tp / spam AS tpr, fp / ham AS fpr,
       curve.threshold AS roc_threshold, curve.tpr AS roc_tpr, curve.fpr AS roc_fpr
FROM best JOIN (${gateway_roc_curve}) curve USING (gateway)
WHERE point_no > 0 ORDER BY abs(curve.threshold - cut), point_no
