SELECT column_name, value, column_name IN ('sex', 'schoolsup', 'internet', 'higher', 'activities') AS is_text,
       if(is_text, NULL, try_cast(value AS DOUBLE)) AS number
FROM (SELECT COLUMNS(* EXCLUDE (student_id, school_id))::VARCHAR FROM student_grades)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
