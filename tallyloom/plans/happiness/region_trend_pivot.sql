FROM (SELECT regional_indicator, 'y' || year AS heading, happiness_score FROM happiness_panel
      WHERE regional_indicator IS NOT NULL AND year BETWEEN 2015 AND 2024 AND isfinite(happiness_score))
PIVOT (avg(happiness_score) FOR heading IN (
    'y2015', 'y2016', 'y2017', 'y2018', 'y2019', 'y2020', 'y2021', 'y2022', 'y2023', 'y2024'))
