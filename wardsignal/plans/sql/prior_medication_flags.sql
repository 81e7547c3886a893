-- The drug groups ordered before each scoring window ended.
-- uses: windows grouped_orders
SELECT
    w.encntr_id,
    obs_nbr,
    max(if(drug_group = 'anticoagulants', 1, 0)) AS anticoagulants,
    max(if(drug_group = 'narcotics', 1, 0)) AS narcotics,
    max(if(drug_group = 'narc_ans', 1, 0)) AS narc_ans,
    max(if(drug_group = 'antipsychotics', 1, 0)) AS antipsychotics,
    max(if(drug_group = 'chemo', 1, 0)) AS chemo
FROM windows w
LEFT JOIN grouped_orders o ON o.encntr_id = w.encntr_id AND orig_order_dt_tm < timeend
WHERE obs_nbr IS NOT NULL
GROUP BY ALL
