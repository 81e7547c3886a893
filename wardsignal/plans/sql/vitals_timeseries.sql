-- The measures, calls and reasons of stays with a call, per second.
-- uses: chart stays vital_codes
SELECT
    encntr_id,
    strftime(epoch_ms(performed_dt_tm), '%Y-%m-%d %H:%M:%S') AS performed_at,
    avg(number) FILTER (vital = 'dbp') AS dbp,
    avg(number) FILTER (vital = 'sbp') AS sbp,
    avg(number) FILTER (vital = 'map') AS map,
    avg(number) FILTER (vital = 'temp') AS temp,
    avg(number) FILTER (vital = 'spo2') AS spo2,
    avg(number) FILTER (vital = 'rr') AS rr,
    avg(number) FILTER (vital = 'pulse') AS pulse,
    avg(number) FILTER (vital = 'hr') AS hr,
    avg(number) FILTER (vital = 'gcs') AS gcs,
    avg(number) FILTER (vital = 'co2') AS co2,
    avg(number) FILTER (event_cd = '703569') AS o2_flow,
    avg(number) FILTER (event_cd = '2700653') AS height,
    avg(number) FILTER (event_cd = '4674677') AS weight,
    avg(number) FILTER (event_cd = '4686698') AS sedation,
    bool_or(event_cd = '54411998') AS is_call,
    string_agg(DISTINCT event_tag, ' | ' ORDER BY event_tag) FILTER (event_cd = '54408578')
        AS rrt_reason,
    arrive_dt_tm,
    depart_dt_tm
FROM chart
JOIN stays USING (encntr_id)
LEFT JOIN vital_codes USING (event_cd)
WHERE has_call AND performed_dt_tm IS NOT NULL AND (
    event_cd IN ('54411998', '54408578')
    OR number IS NOT NULL
        AND (vital IS NOT NULL OR event_cd IN ('703569', '2700653', '4674677', '4686698'))
)
GROUP BY ALL
