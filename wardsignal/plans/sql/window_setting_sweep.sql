-- Coverage and level of the modeled vitals under five windows.
-- uses: cohort_anchors vital_codes
WITH readings AS (
    SELECT lookback_h, gap_h, label, vital, anchor_id, number,
        rank() OVER (
            PARTITION BY lookback_h, gap_h, vital, anchor_id ORDER BY event_end_dt_tm DESC
        ) AS age
    FROM (
        SELECT *, unnest([13, 12, 7, 25, 16]) AS lookback_h, unnest([1, 1, 1, 1, 4]) AS gap_h
        FROM cohort_anchors JOIN vital_codes ON is_modeled
    ) a
    LEFT JOIN chart c ON is_valid AND c.encntr_id = a.encntr_id AND c.event_cd = a.event_cd
        AND event_end_dt_tm > anchor_ms - lookback_h * 3600000
        AND event_end_dt_tm < anchor_ms - gap_h * 3600000
)
SELECT lookback_h, gap_h, label, vital, count(*) AS anchors, count(mean) AS covered_anchors,
    avg(mean) AS mean_of_means, avg(recent) AS mean_of_recent
FROM (
    SELECT * EXCLUDE (number, age), avg(number) AS mean,
        avg(DISTINCT number) FILTER (age = 1) AS recent
    FROM readings
    GROUP BY ALL
)
GROUP BY ALL
