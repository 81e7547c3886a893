-- Lengths with and without a call under four restrictions of main-hospital stays.
-- uses: stays
WITH steps AS (
    SELECT subset, has_call, stay_hours,
        count(*) FILTER (has_call) OVER so_far
            / nullif(count(*) FILTER (has_call) OVER whole, 0) AS call_share,
        count(*) FILTER (NOT has_call) OVER so_far
            / nullif(count(*) FILTER (NOT has_call) OVER whole, 0) AS no_call_share
    FROM (VALUES ('all'), ('admitted'), ('inpatient'), ('both')) AS subsets (subset)
    LEFT JOIN (SELECT * FROM stays WHERE loc_facility_cd = '633867' AND stay_hours IS NOT NULL)
        ON (subset IN ('all', 'inpatient') OR admit_type_cd <> '0')
        AND (subset IN ('all', 'admitted') OR encntr_type_class_cd = '391')
    WINDOW whole AS (PARTITION BY subset), so_far AS (PARTITION BY subset ORDER BY stay_hours)
)
SELECT
    subset,
    count(*) FILTER (has_call) AS call_stays,
    count(*) FILTER (NOT has_call) AS no_call_stays,
    median(stay_hours) FILTER (has_call) AS call_median_hours,
    median(stay_hours) FILTER (NOT has_call) AS no_call_median_hours,
    count(*) FILTER (stay_hours < 0) AS negative_stays,
    max(abs(call_share - no_call_share)) AS ks_d
FROM steps
GROUP BY subset
