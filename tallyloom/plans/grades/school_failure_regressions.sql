SELECT school_id, count(*) AS n, if(min(failures) < max(failures), regr_slope(g3, failures), NULL) AS slope,
       avg(g3) - slope * avg(failures) AS intercept,
       intercept + slope AS predicted_at_1, intercept + 3 * slope AS predicted_at_3
FROM student_grades WHERE school_id IS NOT NULL AND failures IS NOT NULL AND g3 > 0 GROUP BY school_id
