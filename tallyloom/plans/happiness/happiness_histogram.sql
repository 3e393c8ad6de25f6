WITH scores AS (SELECT happiness_score AS score FROM happiness_panel WHERE isfinite(happiness_score)),
limits AS (
    SELECT if(min(score) = max(score), 0.5, 0) AS pad, min(score) - pad AS low, max(score) + pad AS high
    FROM scores HAVING count(*) > 0
), bins AS (
    SELECT bin, low + bin * ((high - low) / 20) AS bin_start,
           if(bin = 19, high, low + (bin + 1) * ((high - low) / 20)) AS bin_end
    FROM (SELECT *, unnest(range(20))::INTEGER AS bin FROM limits)
)
SELECT *, (SELECT count(*) FROM scores WHERE score >= bin_start AND (score < bin_end OR bin = 19)) AS n FROM bins
