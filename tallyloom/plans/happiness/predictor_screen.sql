-- Each explanatory measure of the relation scored against the score.
WITH pairs AS (
    SELECT unnest(range(6)) AS place, happiness_score AS score,
           unnest(['gdp_per_capita', 'social_support', 'life_expectancy', 'freedom', 'generosity', 'corruption']) AS feature,
           unnest([gdp_per_capita, social_support, life_expectancy, freedom, generosity, corruption]) AS value
    FROM scored
), tests AS (
    SELECT place, feature, count(*) AS n, count(*) - 2 AS df,
           if(min(value) < max(value) AND min(score) < max(score), corr(value, score), NULL) AS r
    FROM pairs WHERE isfinite(value) AND isfinite(score) GROUP BY ALL HAVING count(*) > 2
), tails AS (
    SELECT *, ${student_t_tail} AS tail FROM (SELECT *, r * sqrt(df / greatest(1 - r * r, 0)) AS t FROM tests)
), judged AS (SELECT *, coalesce(tail < 0.05 / 6, false) AS survives FROM tails)
SELECT feature, n, r, if(tail < 1e-12, 0, tail) AS p, coalesce(tail < 0.05, false) AS significant, survives,
       survives AND row_number() OVER (ORDER BY survives DESC, round(abs(r), 12) DESC, place) = 1 AS is_strongest
FROM judged
