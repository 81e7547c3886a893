-- Every patient with decoded attributes.
SELECT
    person_id,
    race_cd,
    (SELECT description FROM code_value WHERE code_value = race_cd) AS race_desc,
    ethnic_grp_cd,
    (SELECT description FROM code_value WHERE code_value = ethnic_grp_cd) AS ethnic_grp_desc,
    marital_type_cd,
    (SELECT description FROM code_value WHERE code_value = marital_type_cd) AS marital_type_desc,
    sex_cd,
    (SELECT description FROM code_value WHERE code_value = sex_cd) AS sex_desc,
    deceased_cd,
    (SELECT description FROM code_value WHERE code_value = deceased_cd) AS deceased_desc,
    military_service_cd,
    (SELECT description FROM code_value WHERE code_value = military_service_cd)
        AS military_service_desc,
    vet_military_status_cd,
    (SELECT description FROM code_value WHERE code_value = vet_military_status_cd)
        AS vet_military_status_desc,
    strftime(epoch_ms(birth_dt_tm), '%Y-%m-%d %H:%M:%S') AS birth_date,
    strftime(epoch_ms(deceased_dt_tm), '%Y-%m-%d %H:%M:%S') AS deceased_date,
    cause_of_death,
    (2016 - year(epoch_ms(birth_dt_tm)))::INT AS approx_age
FROM person
