WITH images AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || image_id))
              <= ceil(count(*) OVER (PARTITION BY label) / 5) AS is_test
    FROM (${complete_images}) WHERE label IS NOT NULL
), voters AS (
    SELECT asked.image_id, asked.label, known.label AS predicted
    FROM images asked JOIN images known ON asked.is_test AND NOT known.is_test
    QUALIFY row_number() OVER (
        PARTITION BY asked.image_id
        ORDER BY list_distance(asked.pixels::DOUBLE[], known.pixels::DOUBLE[]), known.image_id) <= 5
)
SELECT image_id, label, predicted, count(*) / sum(count(*)) OVER (PARTITION BY image_id) AS vote_share,
       predicted = label AS correct
FROM voters GROUP BY image_id, label, predicted
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY count(*) DESC, predicted) = 1
