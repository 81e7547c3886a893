-- Each vital's mean over a whole stay.
-- uses: calls vital_codes
SELECT encntr_id, event_cd, description AS event_description,
    EXISTS (SELECT 1 FROM calls WHERE calls.encntr_id = means.encntr_id) AS has_call,
    readings, mean_value
FROM (
    SELECT encntr_id, event_cd, count(*) AS readings, avg(number) AS mean_value
    FROM chart JOIN vital_codes USING (event_cd)
    WHERE encntr_id IS NOT NULL AND number IS NOT NULL
    GROUP BY ALL
) means
LEFT JOIN code_value ON code_value = event_cd
