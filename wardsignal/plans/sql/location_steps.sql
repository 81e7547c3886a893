-- Each state that ends in a move, beside the state that follows it.
-- uses: location_states
SELECT * FROM (
    SELECT encntr_id, s AS state, lead(s) OVER (
        PARTITION BY encntr_id ORDER BY origin DESC, arrive_dt_tm NULLS LAST, encntr_loc_hist_id
    ) AS next
    FROM location_states s
)
WHERE state.location_cd <> next.location_cd
   OR state.med_service_cd <> next.med_service_cd
   OR state.accommodation_cd <> next.accommodation_cd
   OR state.alt_lvl_care_cd <> next.alt_lvl_care_cd
   OR state.specialty_unit_cd <> next.specialty_unit_cd
