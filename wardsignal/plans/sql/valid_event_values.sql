-- The valid chart rows with their numbers.
-- uses: chart
SELECT clinical_event_id, encntr_id, event_cd, event_end_dt_tm, result_val, number AS result_number
FROM chart
WHERE is_valid
