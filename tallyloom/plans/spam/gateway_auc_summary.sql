WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY gateway ORDER BY score)
              + (count(*) OVER (PARTITION BY gateway, score) - 1) / 2 AS midrank
    FROM (${gateway_scores})
), areas AS (
    SELECT gateway, count(*) FILTER (label = 1) AS n_spam, count(*) FILTER (label = 0) AS n_ham,
           (sum(midrank * label) - n_spam * (n_spam + 1) / 2) / nullif(n_spam * n_ham, 0) AS auc
    FROM ranked GROUP BY gateway
), reached AS (
    SELECT DISTINCT ON (gateway) gateway, threshold, fpr, tpr
    FROM (${gateway_roc_curve}) WHERE tpr >= 0.8 ORDER BY point_no
)
FROM areas LEFT JOIN reached USING (gateway)
