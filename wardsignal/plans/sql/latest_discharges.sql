-- The ten long stays that ended last.
-- uses: stays
SELECT
    (row_number() OVER (ORDER BY depart_dt_tm DESC, encntr_id))::INT AS position,
    encntr_id,
    arrive_dt_tm AS encntr_starttime,
    depart_dt_tm AS encntr_endtime,
    (depart_dt_tm - arrive_dt_tm) / 3600000 AS encntr_duration_hrs,
    strftime(epoch_ms(encntr_complete_dt_tm), '%Y-%m-%d %H:%M:%S') AS encntr_complete_time,
    (2016 - year(epoch_ms(birth_dt_tm)))::INT AS age,
    if(sex_cd = '362', 'F', 'M') AS sex,
    description AS race
FROM stays
JOIN person USING (person_id)
LEFT JOIN code_value ON code_value = race_cd
WHERE is_eligible AND depart_dt_tm - arrive_dt_tm > 36 * 3600000
QUALIFY position <= 10
