-- The raw feature table with one row per anchor and feature.
-- uses: anchor_features
SELECT label, feature, value
FROM anchor_features
UNPIVOT INCLUDE NULLS (
    value FOR feature IN (COLUMNS(* EXCLUDE (anchor_id, encntr_id, label, rrt_reason, race)))
)
