-- Recorded arrival and first check-in, per call.
-- uses: calls stays
SELECT clinical_event_id, encntr_id,
    strftime(epoch_ms(arrive_dt_tm), '%Y-%m-%d %H:%M:%S') AS enc_arrive,
    strftime(epoch_ms(first_checkin), '%Y-%m-%d %H:%M:%S') AS ti_checkin,
    arrive_dt_tm, first_checkin AS checkin_dt_tm, true_arrival AS check_in_time
FROM calls JOIN stays USING (encntr_id)
WHERE is_eligible
