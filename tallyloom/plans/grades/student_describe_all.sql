WITH cells AS (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS times FROM (${student_cells}))
SELECT column_name, if(is_text, 'string', 'int') AS data_type, count(*) AS n_rows, count(value) AS n,
       if(is_text, count(DISTINCT value), NULL) AS n_unique,
       if(is_text, first(value ORDER BY times DESC, value), NULL) AS top,
       if(is_text, nullif(max(times), 0), NULL) AS freq,
       round_even(1000 * sum(number) / count(number), 0) / 1000 AS mean, round_even(stddev_samp(number), 3) AS std,
       min(number) AS min, quantile_cont(number, 0.25) AS q1, median(number) AS median,
       quantile_cont(number, 0.75) AS q3, max(number) AS max
FROM cells GROUP BY column_name, is_text
