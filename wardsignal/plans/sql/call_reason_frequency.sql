-- How often each single reason was given.
-- uses: reason_rows
WITH pieces AS (
    SELECT string_split(lower(event_tag), 'other:') AS piece,
        ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blank
    FROM reason_rows
), reasons AS (
    SELECT trim(unnest(string_split(trim(trim(piece[1], blank), '"'), ',')), blank) AS reason
    FROM pieces
    UNION ALL
    SELECT 'other: ' || trim(trim(piece[2], blank), '"') FROM pieces WHERE piece[2] <> ''
)
SELECT reason, count(*) AS occurrences,
    row_number() OVER (ORDER BY count(*) DESC, reason) <= 15 AS in_top_15
FROM reasons
WHERE reason <> ''
GROUP BY reason
