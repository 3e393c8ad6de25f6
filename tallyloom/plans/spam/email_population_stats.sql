SELECT feature, count(value) AS n, coalesce(sum(value), 0) AS total, avg(value) AS mean, median(value) AS median,
       var_pop(value) AS variance, stddev_pop(value) AS std
FROM (${email_cells}) GROUP BY feature
