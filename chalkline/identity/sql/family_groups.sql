WITH RECURSIVE numbers AS (
    SELECT DISTINCT student, number
    FROM (
        SELECT {'school_id': school_id, 'adm_no': adm_no} AS student,
            unnest([squeezed(father_aadhar), squeezed(mother_aadhar)]) AS number
        FROM roster_lines
    )
    WHERE regexp_full_match(number, '\d{12}') AND number <> repeat(number[1], 12)
),
links AS (SELECT DISTINCT a.student AS kin, b.student AS other FROM numbers a JOIN numbers b USING (number)),
reach AS (
    SELECT {'school_id': school_id, 'adm_no': adm_no} AS student, student AS kin FROM roster_lines
    UNION
    SELECT student, other FROM reach JOIN links USING (kin)
)
SELECT student.school_id, student.adm_no, min(kin).school_id AS head_school_id, min(kin).adm_no AS head_adm_no,
    count(*) AS family_size, count(DISTINCT kin.school_id) AS n_schools
FROM reach
GROUP BY student
