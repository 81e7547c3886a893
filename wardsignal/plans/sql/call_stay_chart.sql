-- Readings and call forms, valid or not, of the stays that have a call.
-- uses: calls vital_codes
SELECT * FROM chart
WHERE encntr_id IN (SELECT encntr_id FROM calls) AND (
    event_cd IN (SELECT event_cd FROM vital_codes WHERE is_modeled)
    OR event_cd IN (
        '703565', '703569', '703960', '2700541', '2700653', '4674677', '4686698', '54411998'
    )
)
