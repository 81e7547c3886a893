-- Each call against its stay's bounds and the call before it.
-- uses: calls stays
SELECT
    *,
    coalesce(hours_since_arrival < 0, false) AS before_arrival,
    coalesce(hours_to_departure < 0, false) AS after_departure,
    coalesce(hours_since_previous < 1, false) AS likely_double
FROM (
    SELECT
        clinical_event_id,
        encntr_id,
        count(*) OVER (PARTITION BY encntr_id) AS calls_in_stay,
        (event_end_dt_tm - true_arrival) / 3600000 AS hours_since_arrival,
        (depart_dt_tm - event_end_dt_tm) / 3600000 AS hours_to_departure,
        (event_end_dt_tm - lag(event_end_dt_tm) OVER in_order) / 3600000 AS hours_since_previous
    FROM calls JOIN stays USING (encntr_id)
    WHERE is_eligible
    WINDOW in_order AS (PARTITION BY encntr_id ORDER BY event_end_dt_tm, clinical_event_id)
)
