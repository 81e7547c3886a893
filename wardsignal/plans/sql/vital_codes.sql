-- The ten vitals by name and event code.
SELECT * FROM (VALUES
    ('dbp', '703516', true), ('sbp', '703501', true), ('map', '703306', true),
    ('temp', '703558', true), ('spo2', '3623994', true), ('rr', '703540', true),
    ('pulse', '703511', true),
    ('hr', '2700541', false), ('gcs', '703565', false), ('co2', '4690633', false)
) AS codes (vital, event_cd, is_modeled)
