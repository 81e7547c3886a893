-- The raw feature table.
-- uses: window_features call_reasons
SELECT anchor_id, f.encntr_id, label, if(label = 1, rrt_reason, 'no rrt') AS rrt_reason,
    description AS race,
    f.* EXCLUDE (anchor_id, encntr_id, label, anchor_ms, timestart, timeend, obs_nbr, race_cd)
FROM window_features f
LEFT JOIN call_reasons USING (anchor_id)
LEFT JOIN code_value ON code_value = race_cd
WHERE label IS NOT NULL
