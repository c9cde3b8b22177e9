-- Tenants with both medical and pharmacy claims (no exclusions by default).
SELECT DISTINCT eg_nid FROM medical_cost WHERE eg_nid IN (SELECT eg_nid FROM rx_drug_and_cost)
