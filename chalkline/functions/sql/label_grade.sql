coalesce(list_position(list_transform(
    ['Pre KG', 'LKG', 'UKG', 'I', 'II', 'III', 'IV', 'V', 'VI', 'VII', 'VIII', 'IX', 'X'],
    lambda word: contains(' ' || regexp_replace($1, '[^\pL\pN_ ]', ' . ', 'g') || ' ', ' ' || word || ' ')
), true), 0)
