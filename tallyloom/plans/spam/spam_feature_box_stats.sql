WITH boxed AS (
    SELECT feature, label, value, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.75) OVER box AS q3,
           q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM (${email_cells}) JOIN email_labels USING (email_id)
    WHERE label IN (0, 1) AND value IS NOT NULL
      AND feature IN ('word_freq_free', 'char_freq_exclaim', 'capital_run_length_total')
    WINDOW box AS (PARTITION BY feature, label)
)
SELECT feature, label, count(*) AS n, q1, median(value) AS median, q3,
       least(q1, min(value) FILTER (value >= low)) AS whisker_low,
       greatest(q3, max(value) FILTER (value <= high)) AS whisker_high,
       count(*) FILTER (value < low) AS outliers_low, count(*) FILTER (value > high) AS outliers_high
FROM boxed GROUP BY feature, label, q1, q3
