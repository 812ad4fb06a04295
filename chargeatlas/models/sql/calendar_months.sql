SELECT unnest(generate_series(DATE '2015-10-01', DATE '2023-11-01', INTERVAL 1 MONTH))::DATE AS month_date
