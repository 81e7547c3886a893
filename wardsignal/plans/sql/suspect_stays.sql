-- Stays whose length is missing or under 12 hours.
-- uses: stays
SELECT
    encntr_id,
    stay_hours,
    CASE WHEN stay_hours >= 6 THEN 'under_12h'
         WHEN stay_hours >= 0 THEN 'under_6h'
         WHEN stay_hours < 0 THEN 'negative'
         ELSE 'missing' END AS problem,
    has_call,
    is_eligible
FROM stays
WHERE stay_hours IS NULL OR stay_hours < 12
