-- Cases and controls with their windows.
-- uses: calls stays
SELECT *, anchor_ms - 13 * 3600000 AS timestart, anchor_ms - 3600000 AS timeend
FROM (
    SELECT 'case:' || clinical_event_id AS anchor_id, encntr_id, 1 AS label,
        event_end_dt_tm AS anchor_ms
    FROM calls JOIN stays USING (encntr_id)
    WHERE is_eligible AND event_end_dt_tm IS NOT NULL
    UNION ALL
    SELECT 'control:' || encntr_id, encntr_id, 0,
        arrive_dt_tm + (depart_dt_tm - arrive_dt_tm + 1) // 2
    FROM stays
    WHERE is_eligible AND NOT has_call AND depart_dt_tm - arrive_dt_tm > 26 * 3600000
)
