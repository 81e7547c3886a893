-- Every order once per drug group that its drug belongs to.
SELECT DISTINCT order_id, encntr_id, orig_order_dt_tm, drug_group
FROM med_orders
JOIN mltm_category_drug_xref ON drug_identifier = substr(cki, 9)
JOIN (
    SELECT drug_group, unnest(categories) AS multum_category_id
    FROM (VALUES
        ('anticoagulants', ['261', '262', '283', '285']),
        ('narcotics', ['60']),
        ('narc_ans', ['191']),
        ('antipsychotics', ['77', '210', '251', '341']),
        ('chemo', ['20', '21', '22', '23', '24', '25', '26'])
    ) AS drug_groups (drug_group, categories)
) USING (multum_category_id)
