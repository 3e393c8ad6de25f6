WITH pairs AS (
    SELECT g3, unnest(range(10)) AS place,
           unnest(['age', 'medu', 'fedu', 'traveltime', 'studytime', 'failures', 'absences', 'freetime', 'goout', 'walc']) AS feature,
           unnest([age, medu, fedu, traveltime, studytime, failures, absences, freetime, goout, walc]) AS value
    FROM student_grades WHERE g3 > 0
)
SELECT feature, count(value) AS n, nullif(corr(value, g3), 'nan') AS r,
       row_number() OVER (ORDER BY round(r, 9) NULLS LAST, place)::INTEGER AS rank
FROM pairs GROUP BY feature, place
