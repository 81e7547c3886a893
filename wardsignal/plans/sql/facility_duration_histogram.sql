-- Lengths of each facility's stays with a call, in 300 equal bins.
-- uses: stays
WITH lengths AS (
    SELECT loc_facility_cd, depart_dt_tm - true_arrival AS ms
    FROM stays WHERE has_call AND loc_facility_cd IS NOT NULL AND stay_hours IS NOT NULL
), facilities AS (
    SELECT loc_facility_cd, count(*) AS total,
        min(ms) - if(min(ms) = max(ms), 1800000, 0) AS low,
        if(min(ms) = max(ms), 3600000, max(ms) - min(ms)) AS span
    FROM lengths GROUP BY loc_facility_cd
)
SELECT
    b.loc_facility_cd,
    bin::INT AS bin,
    (low + span * bin / 300) / 3600000 AS low_hours,
    (low + span * (bin + 1) / 300) / 3600000 AS high_hours,
    count(ms) AS stays,
    count(ms) / (total * (span / 300 / 3600000)) AS density
FROM (SELECT *, unnest(range(300)) AS bin FROM facilities) b
LEFT JOIN lengths l
    ON l.loc_facility_cd = b.loc_facility_cd AND least((ms - low) * 300 // span, 299) = bin
GROUP BY b.loc_facility_cd, bin, low, span, total
