-- Lengths of eligible stays in equal bins, placed by whole-number arithmetic.
-- uses: stays
WITH lengths AS (
    SELECT has_call, depart_dt_tm - true_arrival AS ms
    FROM stays WHERE is_eligible AND stay_hours IS NOT NULL
), sides AS (
    SELECT has_call, count(*) AS total, if(has_call, 400, 800) AS bins,
        min(ms) - if(min(ms) = max(ms), 1800000, 0) AS low,
        if(min(ms) = max(ms), 3600000, max(ms) - min(ms)) AS span
    FROM lengths GROUP BY has_call
)
SELECT
    b.has_call,
    bin::INT AS bin,
    (low + span * bin / bins) / 3600000 AS low_hours,
    (low + span * (bin + 1) / bins) / 3600000 AS high_hours,
    count(ms) AS stays,
    count(ms) / (total * (span / bins / 3600000)) AS density
FROM (SELECT *, unnest(range(bins)) AS bin FROM sides) b
LEFT JOIN lengths l ON l.has_call = b.has_call AND least((ms - low) * bins // span, bins - 1) = bin
GROUP BY b.has_call, bin, low, span, bins, total
