-- Rows, repeated rows and broken links per source table.
SELECT table_name, row_count, row_count - distinct_rows AS repeated_rows, row_count - linked_rows AS unlinked_rows
FROM (
    SELECT 'clinical_event' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
        count(*) FILTER (encntr_id IN (SELECT encntr_id FROM encounter)) AS linked_rows
    FROM clinical_event t
    UNION ALL
    SELECT 'encounter', count(*), count(DISTINCT t),
        count(*) FILTER (person_id IN (SELECT person_id FROM person))
    FROM encounter t
    UNION ALL
    SELECT 'encntr_loc_hist', count(*), count(DISTINCT t),
        count(*) FILTER (encntr_id IN (SELECT encntr_id FROM encounter))
    FROM encntr_loc_hist t
    UNION ALL
    SELECT 'med_orders', count(*), count(DISTINCT t),
        count(*) FILTER (encntr_id IN (SELECT encntr_id FROM encounter))
    FROM med_orders t
    UNION ALL
    SELECT 'tracking_item', count(*), count(DISTINCT t),
        count(*) FILTER (encntr_id IN (SELECT encntr_id FROM encounter))
    FROM tracking_item t
    UNION ALL
    SELECT 'tracking_checkin', count(*), count(DISTINCT t),
        count(*) FILTER (tracking_id IN (SELECT tracking_id FROM tracking_item))
    FROM tracking_checkin t
    UNION ALL
    SELECT 'mltm_category_drug_xref', count(*), count(DISTINCT t),
        count(*) FILTER (multum_category_id IN (SELECT multum_category_id FROM mltm_drug_categories))
    FROM mltm_category_drug_xref t
    UNION ALL
    SELECT 'mltm_drug_id', count(*), count(DISTINCT t),
        count(*) FILTER (drug_synonym_id IN (SELECT drug_synonym_id FROM mltm_drug_name))
    FROM mltm_drug_id t
    UNION ALL
    SELECT 'person', count(*), count(DISTINCT t), count(*) FROM person t
    UNION ALL
    SELECT 'code_value', count(*), count(DISTINCT t), count(*) FROM code_value t
    UNION ALL
    SELECT 'mltm_drug_categories', count(*), count(DISTINCT t), count(*) FROM mltm_drug_categories t
    UNION ALL
    SELECT 'mltm_drug_name', count(*), count(DISTINCT t), count(*) FROM mltm_drug_name t
)
