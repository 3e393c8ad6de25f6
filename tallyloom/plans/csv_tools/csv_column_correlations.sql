WITH numeric AS (FROM (${file_columns}) WHERE inferred_type IN ('bigint', 'double')), chosen AS (
    SELECT file_id, content, if(contains(split_part(content, chr(10), 1), ';'), ';', ',') AS separator FROM csv_files
), cells AS (
    SELECT file_id, position, column_name, line_no,
           nullif(try_cast(replace(trim(record[position], ${white_space}), ',', '.') AS DOUBLE), 'nan') AS number
    FROM numeric JOIN (
        SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS line_no FROM (${delimited_files})
    ) USING (file_id)
), tests AS (
    SELECT file_id, a.position AS position_a, b.position AS position_b, a.column_name AS column_a,
           b.column_name AS column_b, count(a.number + b.number) AS n_pairs, n_pairs - 2 AS df,
           if(df > 0, nullif(corr(a.number, b.number), 'nan'), NULL) AS r
    FROM cells a JOIN cells b USING (file_id, line_no) WHERE a.position < b.position GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (df, r, t), round_even(round(r * 1e4, 5), 0) / 1e4 AS pearson_r,
       round_even(round(${student_t_tail} * 1e4, 5), 0) / 1e4 AS p_value
FROM (SELECT *, r * sqrt(abs(df) / greatest(1 - r * r, 0)) AS t FROM tests)
