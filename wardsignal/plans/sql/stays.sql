-- Every stay with its first check-in, its length, its eligibility and whether it has a call.
-- uses: calls
SELECT
    e.*,
    first_checkin,
    coalesce(first_checkin, arrive_dt_tm) AS true_arrival,
    (depart_dt_tm - coalesce(first_checkin, arrive_dt_tm)) / 3600000 AS stay_hours,
    coalesce(
        loc_facility_cd = '633867'
        AND encntr_complete_dt_tm < 4000000000000
        AND encntr_type_class_cd = '391'
        AND admit_type_cd <> '0',
        false
    ) AS is_eligible,
    EXISTS (SELECT 1 FROM calls WHERE calls.encntr_id = e.encntr_id) AS has_call
FROM encounter e
LEFT JOIN (
    SELECT encntr_id, min(checkin_dt_tm) AS first_checkin
    FROM tracking_item JOIN tracking_checkin USING (tracking_id)
    GROUP BY encntr_id
) USING (encntr_id)
