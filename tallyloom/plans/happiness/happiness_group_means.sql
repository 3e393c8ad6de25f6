WITH scored AS (FROM happiness_panel)
${group_ranks}
