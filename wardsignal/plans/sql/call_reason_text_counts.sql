-- How often reasons are free text or staff concern.
-- uses: reason_rows
SELECT
    count(*) AS texts,
    count(*) FILTER (strpos(text, 'other') = 1) AS only_other,
    count(*) FILTER (strpos(text, 'other') > 1) AS other_with_others,
    count(*) FILTER (contains(text, 'staff concern') AND contains(text, 'patient,'))
        AS concern_with_others,
    count(*) FILTER (contains(text, 'staff concern') AND NOT contains(text, 'patient,'))
        AS concern_alone,
    avg(len(string_split(text, ','))) AS mean_pieces
FROM (SELECT lower(event_tag) AS text FROM reason_rows WHERE event_tag IS NOT NULL)
