-- Every timed call in an eligible stay of a known patient, with its feature window and patient
-- details, once per reason that was charted in the same stay at the same instant.
WITH forms AS (
    SELECT clinical_event_id, encntr_id, event_cd, event_end_dt_tm, event_tag
    FROM clinical_event
    WHERE valid_until_dt_tm > :still_open_ms
      AND NOT array_contains(:withdrawn_statuses, result_status_cd)
      AND event_class_cd <> :withdrawn_class
      AND event_end_dt_tm IS NOT NULL
),
calls AS (
    SELECT DISTINCT clinical_event_id AS rrt_ce_id, encntr_id, event_end_dt_tm
    FROM forms
    WHERE event_cd = :call_code
),
reasons AS (
    SELECT DISTINCT clinical_event_id AS reason_ce_id, encntr_id, event_end_dt_tm, event_tag
    FROM forms
    WHERE event_cd = :reason_code
),
patients AS (
    SELECT encntr_id, birth_dt_tm, sex_cd, code_value.description AS race
    FROM encounter
    JOIN person USING (person_id)
    LEFT JOIN code_value ON code_value.code_value = person.race_cd
    WHERE loc_facility_cd = :main_facility
      AND encntr_complete_dt_tm < :still_open_ms
      AND encntr_type_class_cd = :inpatient_class
      AND admit_type_cd <> :unset_code
)
SELECT
    rrt_ce_id,
    reason_ce_id,
    encntr_id,
    event_end_dt_tm,
    event_end_dt_tm - :lookback_h * 3600000L AS timestart,
    event_end_dt_tm - :gap_h * 3600000L AS timeend,
    year(date_from_unix_date(floor(event_end_dt_tm / 86400000)))
        - year(date_from_unix_date(floor(birth_dt_tm / 86400000))) AS age,
    if(sex_cd = :female_code, 'F', 'M') AS sex,
    race,
    event_tag AS rrt_reason
FROM calls
JOIN patients USING (encntr_id)
LEFT JOIN reasons USING (encntr_id, event_end_dt_tm)
