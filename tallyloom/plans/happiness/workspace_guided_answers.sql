WITH answers AS (
    SELECT workspace_id, count(*) AS n_rows, count(score) AS n_scores, avg(score) AS mean, stddev_samp(score) AS std,
           min(score) AS min, quantile_cont(score, 0.25) AS q1, median(score) AS median,
           quantile_cont(score, 0.75) AS q3, max(score) AS max,
           regr_count(score, gdp_per_capita)::BIGINT - 2 AS df,
           if(df > 0, nullif(corr(score, gdp_per_capita), 'nan'), NULL) AS r,
           list(country ORDER BY score DESC, country)
               FILTER (year = 2020 AND country IS NOT NULL AND score IS NOT NULL) AS ranked
    FROM (SELECT *, happiness_score AS score FROM (${happiness_fallback_load})) GROUP BY workspace_id
)
SELECT * EXCLUDE (df, r, t, ranked), round_even(r, 4) AS pearson_r, round_even(${student_t_tail}, 4) AS p_value,
       coalesce(ranked[:5], []) AS top_2020
FROM (SELECT *, r * sqrt(abs(df) / greatest(1 - r * r, 0)) AS t FROM answers)
