-- Every chart row once, with its validity and its number.
SELECT
    *,
    coalesce(
        valid_until_dt_tm > 4000000000000
        AND result_status_cd NOT IN ('31', '36')
        AND event_class_cd <> '654645',
        false
    ) AS is_valid,
    CASE WHEN regexp_full_match(result_val, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
         THEN try_cast(result_val AS DOUBLE) END AS number
FROM (SELECT DISTINCT * FROM clinical_event)
