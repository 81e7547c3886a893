-- Moves per attribute and pair of displayed names.
-- uses: location_steps
SELECT attribute, 'from:[' || a.display || '] to:[' || b.display || ']' AS display_pair,
    count(*) AS moves
FROM (
    SELECT
        unnest(['location', 'med_service', 'accommodation', 'alt_lvl_care', 'specialty_unit'])
            AS attribute,
        unnest([state.location_cd, state.med_service_cd, state.accommodation_cd,
            state.alt_lvl_care_cd, state.specialty_unit_cd]) AS from_cd,
        unnest([next.location_cd, next.med_service_cd, next.accommodation_cd,
            next.alt_lvl_care_cd, next.specialty_unit_cd]) AS to_cd
    FROM location_steps
)
JOIN code_value a ON a.code_value = from_cd
JOIN code_value b ON b.code_value = to_cd
WHERE a.display <> b.display
GROUP BY ALL
