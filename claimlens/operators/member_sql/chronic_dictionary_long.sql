-- The dictionary's chronic-disease slots, one row per code and non-NULL disease, names repaired.
SELECT code, "desc",
       replace(replace(disease, 'Alzheimerâ€™s', 'Alzheimer'), 'Parkinsonâ€™s', 'Parkinson') AS disease,
       group_name, level1_desc, level2_desc
FROM (
    SELECT code, "desc", chronic_disease_1 AS disease, group_name1 AS group_name, level1_desc, level2_desc FROM icd_dictionary
    UNION ALL SELECT code, "desc", chronic_disease_2, group_name2, level1_desc, level2_desc FROM icd_dictionary
    UNION ALL SELECT code, "desc", chronic_disease_3, group_name3, level1_desc, level2_desc FROM icd_dictionary
) WHERE disease IS NOT NULL
