-- The readings and calls of stays with a call, numbered in time order.
-- uses: call_stay_chart
SELECT clinical_event_id, encntr_id,
    row_number() OVER (
        PARTITION BY encntr_id ORDER BY performed_dt_tm NULLS LAST, clinical_event_id
    ) AS seq,
    event_id, person_id, event_cd, kind.description AS event_description, performed_dt_tm,
    strftime(epoch_ms(performed_dt_tm), '%Y-%m-%d %H:%M:%S') AS performed_at,
    event_tag, result_val, units.display AS result_units_display, result_time_units_cd, catalog_cd
FROM call_stay_chart
LEFT JOIN code_value kind ON kind.code_value = event_cd
LEFT JOIN code_value units ON units.code_value = result_units_cd
