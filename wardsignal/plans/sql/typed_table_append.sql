-- The modeling table with its features as floats.
-- uses: training_table
SELECT anchor_id, encntr_id, label, rrt_reason,
    COLUMNS(* EXCLUDE (anchor_id, encntr_id, label, rrt_reason))::FLOAT
FROM training_table
