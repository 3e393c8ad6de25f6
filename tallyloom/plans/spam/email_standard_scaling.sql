WITH usable AS (
    SELECT email_id, label, measured,
           if(row_number() OVER (PARTITION BY label ORDER BY md5('42:' || email_id))
              <= ceil(count(*) OVER (PARTITION BY label) / 5), 'test', 'train') AS side
    FROM (SELECT email_id, list_value(*COLUMNS(* EXCLUDE (email_id))) AS measured
          FROM email_features WHERE isfinite(COLUMNS(* EXCLUDE (email_id))))
    JOIN email_labels USING (email_id) WHERE label IN (0, 1)
), cells AS (
    SELECT email_id, label, side, generate_subscripts(measured, 1) AS place, unnest(measured) AS value FROM usable
), learned AS (
    SELECT place, avg(value) AS centre, if(min(value) < max(value), stddev_pop(value), 1) AS spread
    FROM cells WHERE side = 'train' GROUP BY place
)
SELECT email_id, label, side, list((value - centre) / spread ORDER BY place) AS scaled
FROM cells JOIN learned USING (place) GROUP BY ALL
