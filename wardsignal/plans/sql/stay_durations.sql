-- Every stay with its length and decoded kind.
-- uses: stays
SELECT
    encntr_id, has_call, is_eligible, true_arrival AS checkin_dt_tm, depart_dt_tm,
    stay_hours AS diff_hours, reason_for_visit,
    admit_type_cd,
    (SELECT description FROM code_value WHERE code_value = admit_type_cd) AS admit_type_desc,
    admit_src_cd,
    (SELECT description FROM code_value WHERE code_value = admit_src_cd) AS admit_src_desc,
    encntr_type_cd,
    (SELECT description FROM code_value WHERE code_value = encntr_type_cd) AS encntr_type_desc,
    encntr_type_class_cd,
    (SELECT description FROM code_value WHERE code_value = encntr_type_class_cd)
        AS encntr_type_class_desc,
    loc_facility_cd,
    (SELECT description FROM code_value WHERE code_value = loc_facility_cd) AS loc_facility_desc
FROM stays
