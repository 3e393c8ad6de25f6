WITH typed AS (
    SELECT *, inferred_type = 'string' AS is_text,
           if(is_text, NULL, [try_cast(replace(cell, ',', '.') AS DOUBLE) FOR cell IN filled]) AS numbers,
           if(is_text, list_min([{'rarity': -entry.value::BIGINT, 'cell': entry.key}
                                 FOR entry IN map_entries(list_histogram(filled))]), NULL) AS commonest
    FROM (${file_columns})
)
SELECT file_id, position, column_name, inferred_type, len(filled) AS n,
       if(is_text, list_unique(filled), NULL)::BIGINT AS n_unique, commonest.cell AS top, -commonest.rarity AS freq,
       list_avg(numbers) AS mean, list_stddev_samp(numbers) AS std, list_min(numbers) AS min,
       list_aggregate(numbers, 'quantile_cont', 0.25) AS q1, list_median(numbers) AS median,
       list_aggregate(numbers, 'quantile_cont', 0.75) AS q3, list_max(numbers) AS max
FROM typed
