SELECT student_id,
       [failures, medu, fedu, studytime, if(higher = 'yes', 1, 0), if(schoolsup = 'yes', 1, 0),
        if(internet = 'yes', 1, 0), if(sex = 'M', 1, 0), freetime, if(activities = 'yes', 1, 0),
        traveltime]::DOUBLE[] AS features,
       g3::DOUBLE AS target
FROM student_grades WHERE g3 > 0 AND list_count(features) = 11
