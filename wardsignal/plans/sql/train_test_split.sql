-- The model's rows with the side that seed 0 draws for their stay.
-- uses: model_rows
SELECT anchor_id, encntr_id, label,
    ('0x' || md5('split:0:' || encntr_id)[:13])::BIGINT / pow(16, 13) < 0.3 AS is_test
FROM model_rows
