-- Latest-period members without any chronic-disease match.
SELECT eg_nid, person_id FROM chronic_disease_count WHERE disease_count = 0
