SELECT school_id, bin, count(*) FILTER (g3 = bin OR (bin = 20 AND g3 = 21)) AS n
FROM (SELECT school_id, g3, unnest(range(21))::INTEGER AS bin FROM student_grades WHERE school_id IS NOT NULL)
GROUP BY ALL
