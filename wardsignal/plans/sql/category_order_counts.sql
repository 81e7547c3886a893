-- Orders and stays per watched drug category.
-- uses: stays
SELECT has_call, multum_category_id, category_name, count(DISTINCT order_id) AS order_count,
    count(DISTINCT encntr_id) AS stay_count
FROM med_orders
JOIN stays USING (encntr_id)
JOIN mltm_category_drug_xref ON drug_identifier = substr(cki, 9)
LEFT JOIN mltm_drug_categories USING (multum_category_id)
WHERE loc_facility_cd = '633867' AND encntr_complete_dt_tm < 4000000000000 AND admit_type_cd <> '0'
  AND multum_category_id IN (
      '20', '21', '22', '23', '24', '25', '26', '60', '77', '82', '191', '210', '251', '341'
  )
GROUP BY ALL
