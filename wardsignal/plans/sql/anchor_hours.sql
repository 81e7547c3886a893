-- Every anchor with its hour.
-- uses: cohort_anchors stay_starts
SELECT s.* EXCLUDE (start_s), coalesce(clinical_event_id, 'NA') AS rrt_evt_id,
    strftime(epoch_ms(anchor_ms), '%Y-%m-%d %H:%M:%S') AS rrt_evt_dt_tm,
    if(label = 1, event_title_text, 'NA') AS rrt_evt_text,
    if(label = 1, event_tag, 'NA') AS rrt_evt_tag,
    (anchor_ms // 1000 - start_s + 3600) // 3600 AS rrt_evt_ordinal_hr,
    label
FROM cohort_anchors a
JOIN stay_starts s ON enc_id = a.encntr_id
LEFT JOIN calls ON anchor_id = 'case:' || clinical_event_id
