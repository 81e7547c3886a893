-- The share of eligible stays exposed to each drug group and treatment.
-- uses: stays grouped_orders
WITH kinds (exposure, event_cd) AS (VALUES
    ('anticoagulants', NULL), ('narcotics', NULL), ('narc_ans', NULL), ('antipsychotics', NULL),
    ('chemo', NULL), ('on_iv', '679984'), ('bu_nal', '2797130'), ('buprenorphine', '2797129'),
    ('naloxone', '2798305'), ('dialysis', '186470117')
), exposed AS (
    SELECT encntr_id, drug_group AS exposure FROM grouped_orders
    UNION
    SELECT encntr_id, exposure FROM clinical_event JOIN kinds USING (event_cd)
)
SELECT *, exposed_stays / nullif(cohort_stays, 0) AS share
FROM (
    SELECT side AS has_call, exposure,
        (
            SELECT count(*) FROM exposed x JOIN stays s USING (encntr_id)
            WHERE is_eligible AND s.has_call = side AND x.exposure = cells.exposure
        ) AS exposed_stays,
        (SELECT count(*) FROM stays s WHERE is_eligible AND s.has_call = side) AS cohort_stays
    FROM (SELECT exposure, unnest([true, false]) AS side FROM kinds) cells
)
