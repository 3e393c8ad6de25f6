SELECT measure, count(value) AS n, count(*) - n AS n_dropped, avg(value) AS mean, median(value) AS median,
       stddev_samp(value) AS std, first(value ORDER BY times DESC, value) AS mode
FROM (SELECT *, count(value) OVER (PARTITION BY measure, value) AS times FROM (${forecast_cells}))
GROUP BY measure
