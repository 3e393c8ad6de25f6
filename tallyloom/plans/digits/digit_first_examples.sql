SELECT label, image_id, count(*) OVER (PARTITION BY label) AS n_images,
       [pixels[8 * line + 1:8 * line + 8] FOR line IN range(8)] AS grid
FROM (${complete_images}) WHERE label IS NOT NULL
QUALIFY image_id = min(image_id) OVER (PARTITION BY label)
