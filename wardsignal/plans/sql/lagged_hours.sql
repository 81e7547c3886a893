-- Every anchor beside each hour of its stay that has doses, and how long before that hour was.
-- uses: anchor_hours medication_hourly_counts
SELECT a.*, rrt_evt_ordinal_hr - med_evt_ordinal_hr AS k, cnt, distinct_cnt
FROM anchor_hours a LEFT JOIN medication_hourly_counts USING (enc_id)
