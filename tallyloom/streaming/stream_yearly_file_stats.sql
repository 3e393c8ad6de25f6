SELECT year, count(DISTINCT file_id) AS n_files, count(*) AS n_rows, count(happiness_score) AS n_scores,
       avg(happiness_score) AS mean_score, stddev_samp(happiness_score) AS std_score
FROM (${happiness_yearly_load}) GROUP BY year
