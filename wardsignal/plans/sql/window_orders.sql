-- Orders per drug group inside each window.
-- uses: windows grouped_orders
SELECT
    anchor_id,
    label,
    count(*) FILTER (drug_group = 'anticoagulants') AS anticoagulants,
    count(*) FILTER (drug_group = 'narcotics') AS narcotics,
    count(*) FILTER (drug_group = 'narc_ans') AS narc_ans,
    count(*) FILTER (drug_group = 'antipsychotics') AS antipsychotics,
    count(*) FILTER (drug_group = 'chemo') AS chemo
FROM windows w
LEFT JOIN grouped_orders o ON o.encntr_id = w.encntr_id
    AND orig_order_dt_tm > timestart AND orig_order_dt_tm < timeend
GROUP BY ALL
