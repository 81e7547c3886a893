-- The model's features per scoring window.
-- uses: window_features
SELECT encntr_id, obs_nbr, * EXCLUDE (
    anchor_id, encntr_id, label, anchor_ms, obs_nbr, race_cd,
    hr_mean, hr_recent, gcs_mean, gcs_recent, co2_mean, co2_recent
)
FROM window_features
WHERE obs_nbr IS NOT NULL
