-- Every dose in an eligible stay, with its hour.
-- uses: chart stay_starts
SELECT s.* EXCLUDE (start_s), clinical_event_id AS med_evt_id,
    strftime(epoch_ms(event_end_dt_tm), '%Y-%m-%d %H:%M:%S') AS med_evt_dt_tm,
    event_title_text AS med_evt_text, event_tag AS med_evt_tag,
    (event_end_dt_tm // 1000 - start_s + 3600) // 3600 AS med_evt_ordinal_hr
FROM chart JOIN stay_starts s ON enc_id = encntr_id
WHERE is_valid AND event_class_cd = '232'
