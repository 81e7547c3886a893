-- Kolmogorov-Smirnov tests between the facilities' stays with a call.
-- uses: stays
WITH pairs (facility_a, facility_b) AS (
    VALUES ('633867', '4382264'), ('4382264', '4382273'), ('633867', '4382273')
), steps AS (
    SELECT facility_a, facility_b,
        count(*) FILTER (loc_facility_cd = facility_a) OVER so_far AS a,
        count(*) FILTER (loc_facility_cd = facility_b) OVER so_far AS b,
        count(*) FILTER (loc_facility_cd = facility_a) OVER pair AS n_a,
        count(*) FILTER (loc_facility_cd = facility_b) OVER pair AS n_b
    FROM pairs
    LEFT JOIN (SELECT * FROM stays WHERE has_call AND stay_hours IS NOT NULL)
        ON loc_facility_cd IN (facility_a, facility_b)
    WINDOW pair AS (PARTITION BY facility_a, facility_b),
        so_far AS (PARTITION BY facility_a, facility_b ORDER BY stay_hours)
), distances AS (
    SELECT facility_a, facility_b, n_a, n_b,
        max(abs(a / nullif(n_a, 0) - b / nullif(n_b, 0))) AS ks_d,
        sqrt(nullif(n_a * n_b, 0) / (n_a + n_b)) AS m
    FROM steps GROUP BY facility_a, facility_b, n_a, n_b
)
SELECT facility_a, facility_b, n_a, n_b, ks_d, 1.36 / m AS critical_value,
    ks_d > 1.36 / m AS rejected,
    if(ks_d = 0, 1, (
        SELECT 2 * sum(pow(-1, k - 1) * exp(-2 * pow(k * (m + 0.12 + 0.11 / m) * ks_d, 2)))
        FROM range(1, 2000) AS terms (k)
    )) AS p_value
FROM distances
