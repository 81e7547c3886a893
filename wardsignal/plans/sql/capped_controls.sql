-- The 2700 controls with the lowest ids.
-- uses: cohort_anchors
SELECT (row_number() OVER (ORDER BY encntr_id))::INT AS position, encntr_id,
    anchor_ms AS not_rrt_time
FROM cohort_anchors
WHERE label = 0
QUALIFY position <= 2700
