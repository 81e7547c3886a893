-- Completed main-hospital stays at each step of the cohort choice.
-- uses: stays
SELECT
    count(*) AS complete_stays,
    count(*) FILTER (NOT has_call) AS complete_without_call,
    count(*) FILTER (is_eligible) AS eligible_stays,
    count(*) FILTER (is_eligible AND has_call) AS eligible_with_call,
    count(*) FILTER (is_eligible AND NOT has_call) AS eligible_without_call
FROM stays
WHERE loc_facility_cd = '633867' AND encntr_complete_dt_tm < 4000000000000
