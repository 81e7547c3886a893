-- The model's rows, filled with means and scaled to variance 1.
-- uses: model_rows
SELECT anchor_id, label, coalesce(
    COLUMNS(* EXCLUDE (anchor_id, label))
        / nullif(stddev_pop(COLUMNS(* EXCLUDE (anchor_id, label))) OVER (), 0),
    0
)
FROM (
    SELECT anchor_id, label, coalesce(
        COLUMNS(* EXCLUDE (anchor_id, encntr_id, label))
            - avg(COLUMNS(* EXCLUDE (anchor_id, encntr_id, label))) OVER (),
        0
    )
    FROM model_rows
)
