-- Moves before and inside each anchor's window.
-- uses: cohort_anchors location_steps
SELECT
    anchor_id,
    label,
    count(s.encntr_id) AS prior_changes,
    count(*) FILTER (state.location_cd <> next.location_cd) AS prior_location_changes,
    count(*) FILTER (state.alt_lvl_care_cd <> next.alt_lvl_care_cd) AS prior_care_level_changes,
    count(*) FILTER (state.depart_dt_tm > timestart) AS window_changes,
    min(anchor_ms - state.depart_dt_tm) / 3600000 AS hours_since_change
FROM cohort_anchors a
LEFT JOIN location_steps s ON s.encntr_id = a.encntr_id AND state.depart_dt_tm < timeend
GROUP BY ALL
