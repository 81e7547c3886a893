-- The modeling table, with gaps filled by column means.
-- uses: anchor_features
SELECT anchor_id, encntr_id, label,
    coalesce(rrt_reason, 'Staff Concern/Unknown -- Imputation') AS rrt_reason,
    coalesce(
        COLUMNS(* EXCLUDE (anchor_id, encntr_id, label, rrt_reason)),
        avg(COLUMNS(* EXCLUDE (anchor_id, encntr_id, label, rrt_reason))) OVER ()
    )
FROM (
    SELECT * EXCLUDE (race, hr_mean, hr_recent, gcs_mean, gcs_recent, co2_mean, co2_recent)
    FROM anchor_features
)
