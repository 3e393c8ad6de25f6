-- The finite scores of the relation scored, summed up by year and by region.
SELECT group_kind, group_value, count(*) AS n, count(DISTINCT country) AS n_countries,
       avg(happiness_score) AS mean_score,
       if(min(happiness_score) < max(happiness_score), var_pop(happiness_score) * count(*), 0) AS squares
FROM (SELECT *, unnest(['year', 'region']) AS group_kind, unnest([year::VARCHAR, regional_indicator]) AS group_value
      FROM scored)
WHERE isfinite(happiness_score) AND group_value IS NOT NULL
GROUP BY ALL
