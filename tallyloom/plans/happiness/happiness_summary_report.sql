WITH scored AS MATERIALIZED (${happiness_yearly_load}),
     regions AS (FROM (${group_ranks}) WHERE group_kind = 'region'),
     shift AS (FROM (${group_tests}) WHERE group_kind = 'year' AND group_a = '2019' AND group_b = '2020'),
     strongest AS (FROM (${predictor_screen}) WHERE is_strongest)
SELECT count(DISTINCT country) AS countries, count(DISTINCT year) AS years, avg(happiness_score) AS mean_score,
       median(happiness_score) AS median_score, stddev_samp(happiness_score) AS std_score,
       (SELECT string_agg(group_value, ', ' ORDER BY rank) FROM regions WHERE in_top) AS top_regions,
       (SELECT string_agg(group_value, ', ' ORDER BY rank) FROM regions WHERE in_bottom) AS bottom_regions,
       (SELECT t FROM shift) AS t, (SELECT p_two_sided FROM shift) AS p,
       (SELECT significant FROM shift) AS shift_significant,
       coalesce((SELECT feature FROM strongest), 'None') AS strongest_feature,
       coalesce((SELECT r FROM strongest), 0) AS strongest_r
FROM scored
