-- Descriptive statistics of every raw feature, per label.
-- uses: feature_values
SELECT label, feature, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM feature_values
GROUP BY ALL
