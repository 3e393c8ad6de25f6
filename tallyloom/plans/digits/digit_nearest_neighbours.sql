WITH images AS (${complete_images}), distances AS (
    SELECT asked.image_id, known.image_id AS neighbour_id, known.label AS neighbour_label,
           list_distance(asked.pixels::DOUBLE[], known.pixels::DOUBLE[]) AS distance
    FROM images asked JOIN images known ON asked.label IS NULL AND known.label IS NOT NULL
)
SELECT image_id, row_number() OVER (PARTITION BY image_id ORDER BY distance, neighbour_id)::INTEGER AS rank,
       neighbour_id, neighbour_label, distance
FROM distances QUALIFY rank <= 5
