-- Lengths of eligible stays per type and source of admission.
-- uses: stays
SELECT has_call, attribute, code, count(*) AS stays, avg(stay_hours) AS mean_hours,
    stddev_samp(stay_hours) AS std_hours, min(stay_hours) AS min_hours,
    quantile_cont(stay_hours, 0.25) AS q1_hours, quantile_cont(stay_hours, 0.5) AS median_hours,
    quantile_cont(stay_hours, 0.75) AS q3_hours, max(stay_hours) AS max_hours, description
FROM (
    SELECT has_call, stay_hours, unnest(['admit_type_cd', 'admit_src_cd']) AS attribute,
        unnest([admit_type_cd, admit_src_cd]) AS code
    FROM stays WHERE is_eligible AND stay_hours IS NOT NULL
)
LEFT JOIN code_value ON code_value = code
GROUP BY ALL
