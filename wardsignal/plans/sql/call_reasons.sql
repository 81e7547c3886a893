-- The reasons of each case as one text.
-- uses: cohort_anchors reason_rows
SELECT anchor_id, a.encntr_id,
    string_agg(DISTINCT event_tag, ' | ' ORDER BY event_tag) AS rrt_reason,
    count(DISTINCT event_tag) AS reason_count
FROM cohort_anchors a
LEFT JOIN reason_rows r ON r.encntr_id = a.encntr_id AND event_end_dt_tm = anchor_ms
WHERE label = 1
GROUP BY ALL
