-- The ten stays with a call that seed 0 draws.
-- uses: calls
SELECT (row_number() OVER (ORDER BY md5('sample:0:' || encntr_id)))::INT AS draw, encntr_id,
    count(*) AS calls, count(*) OVER () AS population
FROM calls
WHERE encntr_id IS NOT NULL
GROUP BY encntr_id
QUALIFY draw <= 10
