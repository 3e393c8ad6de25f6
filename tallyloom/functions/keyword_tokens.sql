-- The keyword tokens of the column text.
coalesce(list_distinct([
    regexp_replace(word, '[[:punct:]]', '', 'g')
    FOR word IN regexp_extract_all(lower(text), '[^' || ${white_space} || ']+')
    IF NOT list_contains(string_split(
        'a an the and or in on of for to is are was were by with at from that this as be it its their they we you our your',
        ' '), word)]), [])
