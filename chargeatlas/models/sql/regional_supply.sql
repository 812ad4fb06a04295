WITH months AS (FROM calendar_months)
SELECT * EXCLUDE (operative_kw) FROM ${capacity_by_month}
