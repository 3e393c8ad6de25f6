SELECT column_name, count(value) AS n, count(*) - n AS n_missing, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q1, median(value) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM (SELECT COLUMNS(* EXCLUDE (file_id, workspace_id, country, regional_indicator))::DOUBLE
      FROM (${happiness_yearly_load}))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
