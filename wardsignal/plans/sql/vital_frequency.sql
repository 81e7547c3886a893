-- Readings of the candidate vital codes per hospital.
-- uses: chart
SELECT loc_facility_cd, place.description AS loc_desc, event_cd,
    vital.description AS event_description, count(*) AS readings
FROM chart
JOIN encounter USING (encntr_id)
LEFT JOIN code_value place ON place.code_value = loc_facility_cd
LEFT JOIN code_value vital ON vital.code_value = event_cd
WHERE loc_facility_cd IN ('633867', '4382264', '4382273')
  AND list_contains([
    12597, 316450, 703306, 703307, 703501, 703502, 703511, 703512, 703516, 703517, 703526, 703527,
    703530, 703531, 703535, 703536, 703540, 703541, 703546, 703547, 703558, 703559, 703569, 703570,
    703960, 2696746, 2696748, 2700534, 2700535, 2700537, 2700538, 2700540, 2700541, 2700657,
    2808511, 2808512, 2808515, 2808516, 3623994, 3623995, 3883398, 3995620, 3995621, 3995622,
    3995624, 3995625, 3995627, 3995628, 3995631, 3995632, 3995633, 3995634, 3995635, 3995636,
    3995637, 3995638, 3995639, 3995783, 3996366, 3996450, 3996452, 3996460, 4438077, 4438143,
    4438287, 4438295, 4438302, 4648657, 4648659, 4861961, 27573911, 27573923, 35182975, 35184348,
    35184583, 35253819, 51130653, 111810901, 112278774, 234049565, 313762824, 313762876
  ]::VARCHAR[], event_cd)
GROUP BY ALL
