-- Trigger prefixes with the description of an identical dictionary code.
SELECT t.codes, t.level1, t.level2, d."desc" FROM trigger_lookup t LEFT JOIN icd_dictionary d ON d.code = t.codes
