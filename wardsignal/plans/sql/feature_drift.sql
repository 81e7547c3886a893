-- The population stability index of each feature and month against the model's rows.
-- uses: model_rows scoring_features
WITH measured AS (
    SELECT feature, month, round(value, 9) AS value
    FROM (
        SELECT * EXCLUDE (anchor_id, encntr_id, label), 'baseline' AS month FROM model_rows
        UNION ALL BY NAME
        SELECT * EXCLUDE (encntr_id, obs_nbr, timestart, timeend),
            strftime(epoch_ms(timeend), '%Y-%m') AS month
        FROM scoring_features
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE month)))
), edges AS (
    SELECT feature, k, min(value) AS edge
    FROM (
        SELECT feature, value,
            count(*) OVER (PARTITION BY feature ORDER BY value) AS at_most,
            count(*) OVER (PARTITION BY feature) AS total
        FROM measured
        WHERE month = 'baseline' AND value IS NOT NULL
    ) JOIN range(1, 10) AS tenths (k) ON 10 * at_most >= k * total
    GROUP BY ALL
), binned AS (
    SELECT feature, month, if(value IS NULL, 10, (
        SELECT count(*) FROM edges WHERE edges.feature = measured.feature AND edge < value
    )) AS bin
    FROM measured
), shares AS (
    SELECT feature, month, k, count(*) AS size, avg((bin = k)::INT) AS share,
        greatest(share, 0.0001) AS floored
    FROM binned, range(11) AS bins (k)
    GROUP BY feature, month, k
)
SELECT a.feature, a.month, max(a.size) AS windows,
    max(a.share) FILTER (a.k = 10) AS missing_share,
    sum((a.floored - b.floored) * ln(a.floored / b.floored)) AS psi,
    psi > 0.25 AS drifted
FROM shares a LEFT JOIN shares b ON (b.feature, b.month, b.k) = (a.feature, 'baseline', a.k)
WHERE a.month <> 'baseline'
GROUP BY a.feature, a.month
