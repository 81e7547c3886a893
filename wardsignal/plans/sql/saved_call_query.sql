-- Cases with patient details, once per reason row.
-- uses: cohort_anchors reason_rows
SELECT substr(anchor_id, 6) AS rrt_ce_id, r.clinical_event_id AS reason_ce_id, a.encntr_id,
    anchor_ms AS event_end_dt_tm, timestart, timeend,
    (year(epoch_ms(anchor_ms)) - year(epoch_ms(birth_dt_tm)))::INT AS age,
    if(sex_cd = '362', 'F', 'M') AS sex, description AS race, event_tag AS rrt_reason
FROM cohort_anchors a
JOIN encounter e ON e.encntr_id = a.encntr_id
JOIN person USING (person_id)
LEFT JOIN code_value ON code_value = race_cd
LEFT JOIN reason_rows r ON r.encntr_id = a.encntr_id AND r.event_end_dt_tm = anchor_ms
WHERE label = 1
