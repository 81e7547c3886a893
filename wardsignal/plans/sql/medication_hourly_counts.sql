-- Doses and different drugs per stay and hour.
-- uses: medication_history
SELECT enc_id, med_evt_ordinal_hr, count(*) AS cnt, count(DISTINCT med_evt_text) AS distinct_cnt
FROM medication_history
GROUP BY ALL
