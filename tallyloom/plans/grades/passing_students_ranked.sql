SELECT student_id, school_id, 5 * g3::BIGINT AS grade, grade + 5 AS grade_curved,
       row_number() OVER (ORDER BY g3 DESC, g2 DESC NULLS LAST, student_id) AS position
FROM student_grades WHERE failures = 0 AND grade > 80
