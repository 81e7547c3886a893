-- Calls per eligible stay.
-- uses: calls stays
SELECT encntr_id, count(*) AS calls, count(*) > 1 AS is_repeat,
    row_number() OVER (ORDER BY count(*) DESC, encntr_id) <= 10 AS in_top_10
FROM calls JOIN stays USING (encntr_id)
WHERE is_eligible
GROUP BY encntr_id
