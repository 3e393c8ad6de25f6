WITH sums AS (${group_scores}), tests AS (
    SELECT group_kind, a.group_value AS group_a, b.group_value AS group_b, a.n AS n_a, b.n AS n_b,
           a.mean_score AS mean_a, b.mean_score AS mean_b,
           (mean_a - mean_b) / sqrt(nullif(a.squares + b.squares, 0) / (n_a + n_b - 2) * (1 / n_a + 1 / n_b)) AS t,
           n_a + n_b - 2 AS df
    FROM sums a JOIN sums b USING (group_kind) WHERE a.group_value < b.group_value
), tails AS (SELECT *, ${student_t_tail} AS tail FROM tests)
SELECT * EXCLUDE (tail), if(tail < 1e-12, 0, tail) AS p_two_sided,
       CASE WHEN t >= 0 THEN 1 - tail / 2 WHEN tail < 2e-12 THEN 0 ELSE tail / 2 END AS p_less,
       tail < 0.05 AS significant
FROM tails
