WITH tests AS (
    SELECT school_id, count(*) AS n, avg(5 * g3) AS mean_percent,
           (mean_percent - 70) * sqrt(n) / nullif(stddev_samp(5 * g3), 0) AS t, n - 1 AS df
    FROM student_grades WHERE school_id IS NOT NULL AND g3 > 0 GROUP BY school_id
)
SELECT * EXCLUDE (tail), if(tail < 1e-12, 0, tail) AS p, tail < 0.05 AS significant
FROM (SELECT *, ${student_t_tail} AS tail FROM tests)
