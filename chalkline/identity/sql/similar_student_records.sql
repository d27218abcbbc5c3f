WITH students AS (
    SELECT school_id, adm_no, dob, string_split(upper(squeezed(student_name)), '') AS letters
    FROM enrolments
    QUALIFY academic_year_id = max(academic_year_id) OVER (PARTITION BY school_id, adm_no)
),
pairs AS (
    SELECT a.school_id AS school_id_a, a.adm_no AS adm_no_a, b.school_id AS school_id_b, b.adm_no AS adm_no_b, dob,
        a.letters AS letters_a, b.letters AS letters_b, list_distinct(a.letters || b.letters) AS alphabet
    FROM students a
    JOIN students b USING (dob)
    WHERE (a.school_id, a.adm_no) < (b.school_id, b.adm_no)
)
-- DuckDB measures edits in bytes, so each code point is first given a one-byte stand-in.
SELECT school_id_a, adm_no_a, school_id_b, adm_no_b, dob,
    levenshtein(
        array_to_string(list_transform(letters_a, lambda x: chr(list_position(alphabet, x))), ''),
        array_to_string(list_transform(letters_b, lambda x: chr(list_position(alphabet, x))), '')
    )::INTEGER AS name_distance
FROM pairs
WHERE name_distance <= 2
