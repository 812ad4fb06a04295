SELECT make_date(2024, number, 1) AS month_date, month_date + INTERVAL 1 MONTH AS month_end
FROM range(1, 13) AS numbers(number)
