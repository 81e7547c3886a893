-- Means of two measures per main-hospital stay, from 1 to 5 August 2016.
-- uses: chart stays
WITH means AS (
    SELECT encntr_id, has_call, event_cd, avg(number) AS mean
    FROM chart JOIN stays USING (encntr_id)
    WHERE loc_facility_cd = '633867' AND number IS NOT NULL
      AND performed_dt_tm > epoch_ms(TIMESTAMP '2016-08-01')
      AND performed_dt_tm < epoch_ms(TIMESTAMP '2016-08-05')
    GROUP BY ALL
)
SELECT code_x, code_y, x.encntr_id, x.has_call, x.mean AS mean_x, y.mean AS mean_y
FROM (VALUES
    ('703501', '703516'), ('703558', '703306'), ('703565', '4686698'), ('4674677', '2700653'),
    ('703511', '703540'), ('703540', '4690633'), ('703540', '2700541'), ('3623994', '4690633'),
    ('3623994', '703540')
) AS pairs (code_x, code_y)
JOIN means x ON x.event_cd = code_x
JOIN means y ON y.event_cd = code_y AND y.encntr_id = x.encntr_id
