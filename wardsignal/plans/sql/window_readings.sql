-- Every window beside each valid vital event inside it.
-- uses: windows vital_codes
SELECT w.*, clinical_event_id, vital, is_modeled, event_end_dt_tm, number
FROM windows w
JOIN chart c ON c.encntr_id = w.encntr_id
    AND event_end_dt_tm > timestart AND event_end_dt_tm < timeend
JOIN vital_codes USING (event_cd)
WHERE is_valid
