-- Current drug names that contain 'naloxone'.
SELECT drug_synonym_id, drug_name, drug_identifier, multum_category_id, category_name
FROM mltm_drug_name
LEFT JOIN mltm_drug_id USING (drug_synonym_id)
LEFT JOIN mltm_category_drug_xref USING (drug_identifier)
LEFT JOIN mltm_drug_categories USING (multum_category_id)
WHERE is_obsolete = 'F' AND contains(lower(drug_name), 'naloxone')
