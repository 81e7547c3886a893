-- Every reason row in an eligible stay.
-- uses: chart stays
SELECT clinical_event_id, encntr_id, event_end_dt_tm, event_tag
FROM chart JOIN stays USING (encntr_id)
WHERE is_valid AND event_cd = '54408578' AND is_eligible
