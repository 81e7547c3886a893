-- What the chart showed before each window ended.
-- uses: windows
SELECT
    anchor_id,
    label,
    max(if(event_cd = '49810672' AND result_val = 'Yes', 1, 0)) AS obese,
    max(if(event_cd = '75144985' AND result_val IN (
        'Heavy tobacco smoker', 'Light tobacco smoker', 'Current every day smoker',
        'Current some day smoker', 'Smoker, current status unknown'
    ), 1, 0)) AS smoker,
    max(if(event_cd = '54411998', 1, 0)) AS prev_rrt,
    max(if(event_cd = '679984', 1, 0)) AS on_iv,
    max(if(event_cd IN ('2797129', '2797130', '2798305'), 1, 0)) AS bu_nal,
    max(if(event_cd = '186470117', 1, 0)) AS dialysis
FROM windows w
LEFT JOIN chart c ON c.encntr_id = w.encntr_id AND is_valid AND event_end_dt_tm < timeend
GROUP BY ALL
