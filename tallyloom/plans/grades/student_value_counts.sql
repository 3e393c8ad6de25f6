SELECT column_name, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY number, value) AS position
FROM (${student_cells}) WHERE value IS NOT NULL GROUP BY column_name, value, number
