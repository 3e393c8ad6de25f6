SELECT image_id, len(pixels)::INTEGER AS n_pixels, pixels[:8] AS first_row,
       if(n_pixels = 64, [pixels[8 * line + 1:8 * line + 8] FOR line IN range(8)], NULL) AS grid,
       if(n_pixels = 64, [pixels[1:2], pixels[9:10]], NULL) AS top_left
FROM digit_images
