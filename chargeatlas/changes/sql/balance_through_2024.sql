WITH months AS (SELECT unnest(generate_series(DATE '2015-10-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE
                AS month_date),
     supply AS (FROM ${capacity_by_month})
SELECT * FROM ${balance_of_supply}
