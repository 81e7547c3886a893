-- Which vital features are missing together, per label.
-- uses: anchor_features
SELECT label, array_to_string(gaps, '') AS pattern, list_sum(gaps)::INT AS missing_columns,
    count(*) AS anchors, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM (
    SELECT label, [(value IS NULL)::INT FOR value IN vitals] AS gaps
    FROM (SELECT label, [*COLUMNS('_(mean|recent)$')] AS vitals FROM anchor_features)
)
GROUP BY label, gaps
