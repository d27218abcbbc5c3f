WITH latest AS (
    SELECT school_id, academic_year_id, as_text(p.adm_no) AS adm_no, as_text(permission_upto) AS permission_upto,
        as_money(as_text(fine)) AS fine
    FROM fee_patches p
    JOIN year_labels y ON y.academic_year = as_text(p.academic_year)
    QUALIFY row_number() OVER (
        PARTITION BY school_id, academic_year_id, as_text(p.adm_no)
        ORDER BY entered_at DESC, patch_id DESC, as_text(p.permission_upto) DESC, as_text(p.fine) DESC
    ) = 1
)
SELECT school_id, academic_year_id, adm_no,
    if(p.adm_no IS NULL, l.permission_upto, p.permission_upto) AS permission_upto,
    coalesce(p.fine, l.fine) AS fine, p.adm_no IS NOT NULL AS patched
FROM ledger l
LEFT JOIN latest p USING (school_id, academic_year_id, adm_no)
