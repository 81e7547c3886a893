-- Eligible stays with the times from which their hours are counted.
-- uses: stays
SELECT
    encntr_id AS enc_id,
    strftime(epoch_ms(first_checkin), '%Y-%m-%d %H:%M:%S') AS enc_checkin_dt_tm,
    strftime(epoch_ms(arrive_dt_tm), '%Y-%m-%d %H:%M:%S') AS enc_arrive_dt_tm,
    strftime(epoch_ms(reg_dt_tm), '%Y-%m-%d %H:%M:%S') AS enc_reg_dt_tm,
    strftime(epoch_ms(coalesce(true_arrival, reg_dt_tm)), '%Y-%m-%d %H:%M:%S') AS enc_start_dt_tm,
    coalesce(true_arrival, reg_dt_tm) // 1000 AS start_s
FROM stays
WHERE is_eligible
