SELECT count(*) AS rows_before, count(*) FILTER (g3 > 0) AS rows_after, rows_before - rows_after AS rows_removed,
       nullif(corr(absences, g3), 'nan') AS r_before, nullif(corr(absences, g3) FILTER (g3 > 0), 'nan') AS r_after
FROM student_grades
