list_transform($1, lambda content: array_to_string(
    list_transform(regexp_split_to_array(content, '</?[A-Za-z][^>]*>'), lambda piece: stripped(decoded(piece))), ''
))
