-- All features of every window of a known patient.
-- uses: window_vitals window_flags window_orders
SELECT
    w.*,
    race_cd,
    (year(epoch_ms(anchor_ms)) - year(epoch_ms(birth_dt_tm)))::DOUBLE AS age,
    if(sex_cd = '362', 0, 1)::DOUBLE AS is_male,
    COLUMNS(f.* EXCLUDE (anchor_id, label))::DOUBLE,
    dbp_mean, dbp_recent, sbp_mean, sbp_recent, map_mean, map_recent, temp_mean, temp_recent,
    spo2_mean, spo2_recent, rr_mean, rr_recent, pulse_mean, pulse_recent,
    COLUMNS(o.* EXCLUDE (anchor_id, label))::DOUBLE,
    hr_mean, hr_recent, gcs_mean, gcs_recent, co2_mean, co2_recent
FROM windows w
JOIN encounter USING (encntr_id)
JOIN person USING (person_id)
JOIN window_flags f USING (anchor_id)
JOIN window_orders o USING (anchor_id)
LEFT JOIN (
    PIVOT window_vitals
    ON vital IN ('dbp', 'sbp', 'map', 'temp', 'spo2', 'rr', 'pulse', 'hr', 'gcs', 'co2')
    USING max(mean_value) AS mean, max(recent_value) AS recent
    GROUP BY anchor_id
) USING (anchor_id)
