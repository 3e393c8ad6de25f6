WITH cells AS (${email_cells})
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
       nullif(corr(a.value, b.value), 'nan') AS r
FROM cells a JOIN cells b USING (email_id) GROUP BY ALL
