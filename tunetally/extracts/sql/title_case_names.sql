array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(first_name), ' ')], ' ') AS first_name,
array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(last_name), ' ')], ' ') AS last_name
