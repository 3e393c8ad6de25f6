-- The two-sided p of the columns t and df: Simpson's rule over the angle atan(t / sqrt(df)).
(SELECT 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * step / 3 * list_sum([
            pow(abs(cos(angle + i * step)), df - 1) * if(i IN (0, 2000), 1, 2 + 2 * (i & 1)) FOR i IN range(2001)])
 FROM (SELECT atan(abs(t) / sqrt(df)) AS angle, least(pi() / 2 - angle, 10 / sqrt(df)) / 2000 AS step
       WHERE t IS NOT NULL AND df > 0))
