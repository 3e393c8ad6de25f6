SELECT student_id, if(place <= n_test, 'test', 'train') AS side, n - n_test AS n_train, n_test
FROM (SELECT student_id, row_number() OVER (ORDER BY md5('42:' || student_id)) AS place,
             count(*) OVER () AS n, ceil(n / 5)::BIGINT AS n_test
      FROM student_grades)
