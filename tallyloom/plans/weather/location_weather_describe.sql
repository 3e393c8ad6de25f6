SELECT location_id, measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM (SELECT DISTINCT * FROM (${forecast_cells})) GROUP BY ALL
