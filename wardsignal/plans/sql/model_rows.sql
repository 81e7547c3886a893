-- The anchors that the model may use.
-- uses: anchor_features
SELECT * FROM (
    SELECT * EXCLUDE (
        rrt_reason, race, hr_mean, hr_recent, gcs_mean, gcs_recent, co2_mean, co2_recent
    )
    FROM anchor_features
)
WHERE list_sum([*COLUMNS('_(mean|recent)$')]) <> 0
  AND (label = 1 OR pulse_mean + rr_mean + map_mean + temp_mean + spo2_mean IS NOT NULL)
