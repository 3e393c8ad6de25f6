WITH scored AS (FROM happiness_panel)
FROM (${predictor_screen})
