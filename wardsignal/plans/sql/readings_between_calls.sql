-- Readings per code between consecutive call times.
-- uses: call_stay_chart
SELECT encntr_id, start_ms, end_ms, event_cd, count(*) AS readings
FROM (
    SELECT encntr_id, performed_dt_tm AS end_ms,
        lag(performed_dt_tm, 1, 0) OVER (PARTITION BY encntr_id ORDER BY performed_dt_tm)
            AS start_ms
    FROM call_stay_chart
    WHERE event_cd = '54411998' AND performed_dt_tm IS NOT NULL
    GROUP BY encntr_id, performed_dt_tm
)
JOIN call_stay_chart USING (encntr_id)
WHERE event_cd <> '54411998' AND performed_dt_tm > start_ms AND performed_dt_tm < end_ms
GROUP BY ALL
