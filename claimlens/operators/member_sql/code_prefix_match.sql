-- Each latest-year code with every trigger of 3 to 6 characters equal to its leading characters.
SELECT c.icd_code, t.codes AS trigger_code, t.level1, t.level2
FROM (SELECT DISTINCT icd_code FROM latest_period_diagnoses) c
JOIN trigger_lookup t ON length(t.codes) BETWEEN 3 AND 6 AND substring(c.icd_code, 1, length(t.codes)) = t.codes
