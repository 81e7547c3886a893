-- Ordered drugs with their categories.
SELECT drug_identifier, multum_category_id, category_name
FROM mltm_category_drug_xref
LEFT JOIN mltm_drug_categories USING (multum_category_id)
WHERE drug_identifier IN (SELECT substr(cki, 9) FROM med_orders)
