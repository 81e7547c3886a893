-- Body mass index from the first height and weight known before each window ended.
-- uses: windows
WITH firsts AS (
    SELECT anchor_id, event_cd, number, result_units_cd
    FROM windows JOIN chart USING (encntr_id)
    WHERE is_valid AND event_cd IN ('2700653', '4674677') AND event_end_dt_tm < timeend
    QUALIFY row_number() OVER (
        PARTITION BY anchor_id, event_cd ORDER BY performed_dt_tm NULLS LAST, clinical_event_id
    ) = 1
)
SELECT
    w.anchor_id,
    encntr_id,
    obs_nbr,
    if(height.result_units_cd = '267', height.number * 2.54, height.number) AS height_cm,
    weight.number AS weight_kg,
    weight_kg / pow(nullif(height_cm, 0) / 100, 2) AS bmi,
    CASE WHEN height.anchor_id IS NULL OR weight.anchor_id IS NULL THEN NULL
         WHEN bmi > 30 AND year(epoch_ms(timeend)) - year(epoch_ms(birth_dt_tm)) > 19 THEN 1
         ELSE 0 END AS obese
FROM windows w
JOIN encounter USING (encntr_id)
JOIN person USING (person_id)
LEFT JOIN firsts height ON height.anchor_id = w.anchor_id AND height.event_cd = '2700653'
LEFT JOIN firsts weight ON weight.anchor_id = w.anchor_id AND weight.event_cd = '4674677'
