-- Completed main-hospital stays by kind.
-- uses: stays
SELECT has_call, attribute, code, description, count(*) AS stays,
    count(*) FILTER (encntr_type_class_cd = '391') AS inpatient_stays
FROM (
    SELECT has_call, encntr_type_class_cd,
        unnest(['admit_type_cd', 'admit_src_cd', 'encntr_type_cd', 'encntr_type_class_cd'])
            AS attribute,
        unnest([admit_type_cd, admit_src_cd, encntr_type_cd, encntr_type_class_cd]) AS code
    FROM stays
    WHERE loc_facility_cd = '633867' AND encntr_complete_dt_tm < 4000000000000
)
LEFT JOIN code_value ON code_value = code
GROUP BY ALL
