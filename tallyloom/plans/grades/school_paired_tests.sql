WITH tests AS (
    SELECT school_id, count(*) AS n, avg(g1 - g2) AS mean_diff,
           mean_diff * sqrt(n) / nullif(stddev_samp(g1 - g2), 0) AS t, n - 1 AS df
    FROM student_grades WHERE school_id IS NOT NULL AND g1 - g2 IS NOT NULL GROUP BY school_id
)
SELECT * EXCLUDE (tail), if(tail < 1e-12, 0, tail) AS p, tail < 0.05 AS significant
FROM (SELECT *, ${student_t_tail} AS tail FROM tests)
