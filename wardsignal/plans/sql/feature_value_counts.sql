-- How often each value of the flags and drug counts occurs, per label.
-- uses: feature_values
SELECT label, feature, value, count(*) AS occurrences
FROM feature_values
WHERE NOT regexp_matches(feature, '^age$|_(mean|recent)$')
GROUP BY ALL
