-- Each state that ends in a move, with the following codes, change flags and readable texts.
-- uses: location_steps
WITH changes AS (
    SELECT
        state.*,
        next.location_cd AS next_location_cd,
        next.med_service_cd AS next_med_service_cd,
        next.accommodation_cd AS next_accommodation_cd,
        next.alt_lvl_care_cd AS next_alt_lvl_care_cd,
        next.specialty_unit_cd AS next_specialty_unit_cd,
        next.loc_facility_cd AS next_loc_facility_cd,
        next.loc_building_cd AS next_loc_building_cd,
        next.loc_nurse_unit_cd AS next_loc_nurse_unit_cd,
        next.loc_room_cd AS next_loc_room_cd,
        next.loc_bed_cd AS next_loc_bed_cd,
        next.service_category_cd AS next_service_category_cd,
        next.program_service_cd AS next_program_service_cd,
        if(state.location_cd <> next.location_cd, 1, 0) AS location_cd_chg,
        if(state.med_service_cd <> next.med_service_cd, 1, 0) AS med_service_cd_chg,
        if(state.accommodation_cd <> next.accommodation_cd, 1, 0) AS accommodation_cd_chg,
        if(state.alt_lvl_care_cd <> next.alt_lvl_care_cd, 1, 0) AS alt_lvl_care_cd_chg,
        if(state.specialty_unit_cd <> next.specialty_unit_cd, 1, 0) AS specialty_unit_cd_chg,
        if(state.loc_facility_cd <> next.loc_facility_cd, 1, 0) AS loc_facility_cd_chg,
        if(state.loc_building_cd <> next.loc_building_cd, 1, 0) AS loc_building_cd_chg,
        if(state.loc_nurse_unit_cd <> next.loc_nurse_unit_cd, 1, 0) AS loc_nurse_unit_cd_chg,
        if(state.loc_room_cd <> next.loc_room_cd, 1, 0) AS loc_room_cd_chg,
        if(state.loc_bed_cd <> next.loc_bed_cd, 1, 0) AS loc_bed_cd_chg
    FROM location_steps
)
SELECT
    changes.* REPLACE (
        strftime(epoch_ms(transaction_dt_tm), '%Y-%m-%d %H:%M:%S') AS transaction_dt_tm,
        strftime(epoch_ms(activity_dt_tm), '%Y-%m-%d %H:%M:%S') AS activity_dt_tm,
        strftime(epoch_ms(arrive_dt_tm), '%Y-%m-%d %H:%M:%S') AS arrive_dt_tm,
        strftime(epoch_ms(depart_dt_tm), '%Y-%m-%d %H:%M:%S') AS depart_dt_tm,
        strftime(epoch_ms(beg_effective_dt_tm), '%Y-%m-%d %H:%M:%S') AS beg_effective_dt_tm,
        strftime(epoch_ms(end_effective_dt_tm), '%Y-%m-%d %H:%M:%S') AS end_effective_dt_tm,
        strftime(epoch_ms(updt_dt_tm), '%Y-%m-%d %H:%M:%S') AS updt_dt_tm,
        strftime(epoch_ms(alt_lvl_care_dt_tm), '%Y-%m-%d %H:%M:%S') AS alt_lvl_care_dt_tm,
        strftime(epoch_ms(alc_decomp_dt_tm), '%Y-%m-%d %H:%M:%S') AS alc_decomp_dt_tm
    ),
    displays[COLUMNS('(.*)_cd$')] AS "\1_display",
    descriptions[COLUMNS('(.*)_cd$')] AS "\1_description"
FROM changes, (
    SELECT map_from_entries(list((code_value.code_value, display))) AS displays,
        map_from_entries(list((code_value.code_value, description))) AS descriptions
    FROM code_value
)
