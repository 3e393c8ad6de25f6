SELECT image_id, label, pixels FROM digit_images WHERE len(pixels) = 64 AND list_count(pixels) = 64
