-- The readings of the modeled vitals in each scoring window.
-- uses: window_readings
SELECT w.encntr_id, w.obs_nbr, clinical_event_id, vital,
    (event_end_dt_tm - w.timestart) / 3600000 AS hours_into_window, number AS value
FROM windows w
LEFT JOIN window_readings r ON r.anchor_id = w.anchor_id AND is_modeled
WHERE w.obs_nbr IS NOT NULL
