SELECT tla_name, month_date,
       count(*) FILTER (first_registration_month_date = month_date) AS registrations,
       count(ev_type) FILTER (first_registration_month_date = month_date) AS ev_registrations,
       count(district_name) AS registrations_12m, count(ev_type) AS ev_registrations_12m,
       ev_registrations / nullif(registrations, 0) AS ev_share,
       ev_registrations_12m / nullif(registrations_12m, 0) AS ev_share_12m
FROM (FROM official_regions, calendar_months)
LEFT JOIN parsed_vehicles ON district_name = tla_name
     AND first_registration_month_date BETWEEN month_date - INTERVAL 11 MONTH AND month_date
GROUP BY 1, 2
