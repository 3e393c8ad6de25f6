len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32 AND len([x FOR x IN embedding IF x <> 0]) > 0
