-- Medical cost rows whose service start lies in the tenant's latest rolling year.
SELECT m.* FROM medical_cost m JOIN latest_periods p USING (eg_nid)
WHERE m.service_period_start_date > p.period_start AND m.service_period_start_date <= p.period_end
