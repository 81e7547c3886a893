-- The windows of all anchors, and the scoring windows, which have an obs_nbr instead of a label.
-- uses: cohort_anchors
SELECT * FROM cohort_anchors
UNION ALL BY NAME
SELECT 'score:' || encntr_id || ':' || n AS anchor_id, encntr_id, n AS obs_nbr,
    arrive_dt_tm + n * 43200000 AS anchor_ms,
    arrive_dt_tm + (n - 1) * 43200000 AS timestart,
    arrive_dt_tm + n * 43200000 AS timeend
FROM (SELECT *, unnest([1, 2, 3]) AS n FROM stays)
WHERE is_eligible AND depart_dt_tm - arrive_dt_tm > 36 * 3600000
  AND person_id IN (SELECT person_id FROM person)
