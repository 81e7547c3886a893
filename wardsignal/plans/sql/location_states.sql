-- The active past and current states whose codes are all known.
WITH states AS (
    SELECT 'H' AS origin, h.*, reg_dt_tm
    FROM (SELECT DISTINCT *, [*COLUMNS('_cd$')] AS codes FROM encntr_loc_hist) h
    JOIN encounter USING (encntr_id)
    UNION ALL BY NAME
    SELECT 'E' AS origin, 'NA' AS encntr_loc_hist_id, *, [*COLUMNS('_cd$')] AS codes
    FROM (
        SELECT * EXCLUDE (person_id, encntr_complete_dt_tm, admit_src_cd, reason_for_visit)
        FROM encounter
    )
)
SELECT * EXCLUDE (codes, reg_dt_tm) REPLACE (coalesce(arrive_dt_tm, reg_dt_tm) AS arrive_dt_tm)
FROM states
WHERE active_ind = '1' AND end_effective_dt_tm > epoch_ms(TIMESTAMP '2016-09-01')
  AND list_count(codes) = len(codes)
  AND list_has_all((SELECT list(code_value) FROM code_value), codes)
