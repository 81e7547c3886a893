-- Stay lengths by cohort and, for stays with a call, by facility.
-- uses: stays
SELECT scope, group_name, count(*) AS stays, avg(stay_hours) AS mean_hours,
    stddev_samp(stay_hours) AS std_hours, min(stay_hours) AS min_hours,
    quantile_cont(stay_hours, 0.25) AS q1_hours, quantile_cont(stay_hours, 0.5) AS median_hours,
    quantile_cont(stay_hours, 0.75) AS q3_hours, max(stay_hours) AS max_hours
FROM (
    SELECT 'cohort' AS scope, if(has_call, 'call', 'no_call') AS group_name, stay_hours
    FROM stays WHERE is_eligible
    UNION ALL
    SELECT 'facility', loc_facility_cd, stay_hours
    FROM stays WHERE has_call AND loc_facility_cd IS NOT NULL
)
WHERE stay_hours IS NOT NULL
GROUP BY ALL
