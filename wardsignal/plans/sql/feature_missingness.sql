-- How often each vital feature is missing, per label.
-- uses: feature_values
SELECT label, feature, count(*) AS anchors, count(*) - count(value) AS missing,
    (count(*) - count(value)) / count(*) AS missing_share
FROM feature_values
WHERE regexp_matches(feature, '_(mean|recent)$')
GROUP BY ALL
