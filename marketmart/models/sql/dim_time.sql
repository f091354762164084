SELECT DATE '2020-01-01' + n::INT AS date_day,
    year(date_day)::INT AS date_year,
    month(date_day)::INT AS date_month,
    day(date_day)::INT AS day_of_month,
    dayofweek(date_day)::INT AS day_of_week,
    quarter(date_day)::INT AS date_quarter,
    rpad(dayname(date_day), 9, ' ') AS day_name,
    rpad(monthname(date_day), 9, ' ') AS month_name,
    isodow(date_day) > 5 AS is_weekend,
    NOT is_weekend AS is_trading_day
FROM range(3650) AS numbers (n)
